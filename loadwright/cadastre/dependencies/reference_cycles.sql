WITH RECURSIVE listed AS (
    SELECT DISTINCT schema_name, table_name FROM catalog_columns WHERE side = 'target'
), links AS (
    SELECT DISTINCT c.schema_name, c.table_name AS child, c.ref_table AS parent
    FROM catalog_columns c
    JOIN listed t ON t.schema_name = c.schema_name AND t.table_name = c.ref_table
    WHERE c.side = 'target'
), reaches AS (
    SELECT * FROM links
    UNION
    SELECT r.schema_name, r.child, l.parent
    FROM reaches r JOIN links l ON l.schema_name = r.schema_name AND l.child = r.parent
)
SELECT there.schema_name, there.child AS table_name, min(there.parent) AS group_name,
    count(*) AS group_size
FROM reaches there
JOIN reaches back
    ON back.schema_name = there.schema_name AND back.child = there.parent
    AND back.parent = there.child
GROUP BY ALL
