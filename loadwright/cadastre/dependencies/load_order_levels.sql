WITH RECURSIVE listed AS (
    SELECT DISTINCT schema_name, table_name FROM catalog_columns WHERE side = 'target'
), links AS (
    SELECT DISTINCT c.schema_name, c.table_name AS child, c.ref_table AS parent
    FROM catalog_columns c
    JOIN listed t ON t.schema_name = c.schema_name AND t.table_name = c.ref_table
    WHERE c.side = 'target' AND c.table_name <> c.ref_table
), reaches AS (
    SELECT * FROM links
    UNION
    SELECT r.schema_name, r.child, l.parent
    FROM reaches r JOIN links l ON l.schema_name = r.schema_name AND l.child = r.parent
), blocked AS (
    SELECT schema_name, child
    FROM reaches SEMI JOIN (FROM reaches WHERE child = parent) USING (schema_name, parent)
), walks AS (
    SELECT schema_name, table_name, 0 AS steps FROM listed t
    ANTI JOIN blocked b ON b.schema_name = t.schema_name AND b.child = t.table_name
    UNION
    SELECT l.schema_name, l.child, w.steps + 1
    FROM walks w
    JOIN links l ON l.schema_name = w.schema_name AND l.parent = w.table_name
    ANTI JOIN blocked b ON b.schema_name = l.schema_name AND b.child = l.child
)
SELECT t.schema_name, t.table_name,
    (SELECT count(*) FROM links l WHERE l.schema_name = t.schema_name AND l.child = t.table_name)
        AS parent_count,
    load_level
FROM listed t
NATURAL LEFT JOIN (SELECT schema_name, table_name, max(steps) AS load_level FROM walks GROUP BY ALL)
