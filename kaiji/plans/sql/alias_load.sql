-- One alias target per key: the target of the key's last line.
SELECT normalized_name, arg_max(correct_name, line) AS correct_name
FROM name_aliases
GROUP BY normalized_name
