SELECT rule_id, rule_set, count(failure_id) AS matched, count(*) FILTER (wins) AS won,
    CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS finding
FROM routing_rules LEFT JOIN {{rule_matches}} USING (rule_id, rule_set)
GROUP BY rule_id, rule_set
