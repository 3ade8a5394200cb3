WITH placed AS (
    SELECT r.*, s.t_basket FROM readings r JOIN springs s ON s.t_id = r.spring
), lost_springs AS (
    FROM springs ANTI JOIN spring_mirror USING (spring_no)
), lost_readings AS (
    FROM placed ANTI JOIN reading_mirror USING (spring, metric, measured_at)
)
SELECT b.t_id AS t_basket, d.datasetname, b.topic,
    (SELECT count(*) FROM springs x WHERE x.t_basket = b.t_id) AS spring_count,
    (SELECT count(*) FROM lost_springs x WHERE x.t_basket = b.t_id) AS springs_lost,
    (SELECT count(*) FROM placed x WHERE x.t_basket = b.t_id) AS reading_count,
    (SELECT count(*) FROM lost_readings x WHERE x.t_basket = b.t_id) AS readings_lost
FROM basket_registry b LEFT JOIN dataset_registry d ON d.t_id = b.dataset
