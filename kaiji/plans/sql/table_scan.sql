-- The stored major-shareholder table, whole.
SELECT * FROM major_holders
