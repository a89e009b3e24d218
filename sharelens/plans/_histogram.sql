finite AS (SELECT revenue_value AS x FROM revenue_values WHERE revenue_value IS NOT NULL AND isfinite(revenue_value)),
range_ends AS (
  SELECT CASE WHEN min(x) IS NULL THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN max(x) IS NULL THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM finite
),
edges AS (SELECT lo, (hi - lo) / 30.0 AS w FROM range_ends),
guessed AS (SELECT x, lo, w, least(greatest(floor((x - lo) / w), 0), 29) AS guess FROM finite, edges),
lowered AS (SELECT x, lo, w, CASE WHEN lo + guess * w > x THEN guess - 1 ELSE guess END AS b FROM guessed),
binned AS (SELECT CASE WHEN b < 29 AND lo + (b + 1) * w <= x THEN b + 1 ELSE b END AS bin FROM lowered),
histogram AS (
  SELECT CAST(r.bin AS INTEGER) AS bin, e.lo + r.bin * e.w AS lower, e.lo + (r.bin + 1) * e.w AS upper,
         count(h.bin) AS count
  FROM (SELECT range AS bin FROM range(30)) r CROSS JOIN edges e
  LEFT JOIN binned h ON h.bin = r.bin
  GROUP BY r.bin, e.lo, e.w
)
