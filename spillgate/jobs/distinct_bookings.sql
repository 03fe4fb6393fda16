SELECT * FROM {{booking_rows}} WHERE copy = 1
