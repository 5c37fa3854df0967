-- 100000 synthetic flowers: class by cumulative weight, measurements uniform in the class bounds.
WITH b AS (SELECT DISTINCT class_name, feature, least(bound_a, bound_b) AS lo, greatest(bound_a, bound_b) AS hi, class_weight
           FROM class_bounds WHERE spec_name = 'iris'),
cls AS (SELECT class_name, sum(w) OVER (ORDER BY class_name ROWS UNBOUNDED PRECEDING) AS cum, row_number() OVER (ORDER BY class_name DESC) AS from_end
        FROM (SELECT DISTINCT class_name, class_weight AS w FROM b)),
ids AS (SELECT range AS i FROM range(100000)),
pick AS (
  SELECT i, coalesce((SELECT class_name FROM cls WHERE cum > ('0x' || substr(md5('42:class:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 ORDER BY cum LIMIT 1),
                     (SELECT class_name FROM cls WHERE from_end = 1)) AS variety FROM ids
)
SELECT i AS row_id, variety,

  (SELECT lo + (hi - lo) * ('0x' || substr(md5('42:sepal_length:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 FROM b WHERE b.class_name = pick.variety AND b.feature = 'sepal_length') AS sepal_length,
  (SELECT lo + (hi - lo) * ('0x' || substr(md5('42:sepal_width:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 FROM b WHERE b.class_name = pick.variety AND b.feature = 'sepal_width') AS sepal_width,
  (SELECT lo + (hi - lo) * ('0x' || substr(md5('42:petal_length:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 FROM b WHERE b.class_name = pick.variety AND b.feature = 'petal_length') AS petal_length,
  (SELECT lo + (hi - lo) * ('0x' || substr(md5('42:petal_width:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 FROM b WHERE b.class_name = pick.variety AND b.feature = 'petal_width') AS petal_width
FROM pick
