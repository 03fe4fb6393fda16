"""Jobs that route failures using the delivery rules, a rules table or a custom resolver."""
