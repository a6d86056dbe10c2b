"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

ACCURACY_SQL = """
SELECT run_id, split, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE predicted_band = actual_band) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE predicted_band = actual_band) AS DOUBLE) / count(*) AS accuracy
FROM band_predictions GROUP BY run_id, split
"""

CONFUSION_COUNTS_SQL = """
SELECT run_id, split, actual_band, predicted_band, CAST(count(*) AS BIGINT) AS rows
FROM band_predictions GROUP BY run_id, split, actual_band, predicted_band
"""

CLASSIFICATION_REPORT_SQL = """
WITH t AS (SELECT * FROM band_predictions WHERE split = 'test'),
classes AS (SELECT DISTINCT run_id, actual_band AS label FROM t
            UNION SELECT DISTINCT run_id, predicted_band FROM t WHERE predicted_band IS NOT NULL),
per AS (
  SELECT c.run_id, c.label,
    (SELECT count(*) FROM t WHERE t.run_id = c.run_id AND actual_band = c.label AND predicted_band = c.label) AS tp,
    (SELECT count(*) FROM t WHERE t.run_id = c.run_id AND predicted_band = c.label) AS called,
    (SELECT count(*) FROM t WHERE t.run_id = c.run_id AND actual_band = c.label) AS support
  FROM classes c),
m AS (
  SELECT run_id, label,
    CASE WHEN called = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / called END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / support END AS recall, support
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT run_id, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY run_id
"""

QUALITY_GATE_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n_test,
  CAST(count(*) FILTER (WHERE predicted_band = actual_band) AS DOUBLE) / count(*) AS accuracy,
  0.7::DOUBLE AS threshold,
  CAST(count(*) FILTER (WHERE predicted_band = actual_band) AS DOUBLE) / count(*) >= 0.7 AS passed,
  CASE WHEN CAST(count(*) FILTER (WHERE predicted_band = actual_band) AS DOUBLE) / count(*) >= 0.7
       THEN 'accepted' ELSE 'rejected: accuracy below threshold' END AS message
FROM band_predictions WHERE split = 'test' GROUP BY run_id
"""

_REPORT_ACCURACY = """
SELECT report_id, run_id, written_at,
  CASE WHEN json_valid(body)
        AND json_type(body, '$.classification_metrics.accuracy.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(body, '$.classification_metrics.accuracy.value') AS DOUBLE) END AS accuracy
FROM evaluation_reports
"""

MODEL_QUALITY_GATE_SQL = f"""
SELECT report_id, run_id, written_at, accuracy, coalesce(accuracy >= 0.7, false) AS passed,
  CASE WHEN accuracy >= 0.7 THEN 'ok' WHEN accuracy IS NULL THEN 'no_accuracy' ELSE 'below_threshold' END AS reason
FROM ({_REPORT_ACCURACY}) r
"""

RUN_VERDICTS_SQL = f"""
SELECT run_id, reports, report_id, written_at, accuracy, passed, reason FROM (
  SELECT g.*, CAST(count(*) OVER (PARTITION BY run_id) AS BIGINT) AS reports,
         row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, report_id DESC) AS rn
  FROM ({MODEL_QUALITY_GATE_SQL}) g) x
WHERE rn = 1
"""

PREDICTIONS_JSON_SQL = """
SELECT prediction_id, run_id, film_id, predicted_band AS prediction FROM band_predictions
"""
