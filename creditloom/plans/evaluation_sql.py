"""DuckDB reference queries for the evaluation jobs."""

from creditloom.plans.inputs_sql import CARD_HOLDERS, RISK_TIERS

_EVALUATED_CTE = f"""
WITH evaluated AS (
    SELECT model_name, default_prob, label, (default_prob > 0.5)::INT AS guess
    FROM score_log JOIN {CARD_HOLDERS} ON id_number = person_id WHERE NOT isnan(default_prob)
)"""

CONFUSION_MATRIX = f"""{_EVALUATED_CTE}
SELECT model_name, actual, predicted, count(*) FILTER (label = actual AND guess = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM evaluated) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""{_EVALUATED_CTE}, classes AS (
    SELECT model_name, class::VARCHAR AS report_line,
           coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS precision_score,
           coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM evaluated) GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

ROC_CURVE = f"""{_EVALUATED_CTE}, steps AS (
    SELECT model_name, default_prob AS threshold, sum(label) AS bads, sum(1 - label) AS goods
    FROM evaluated GROUP BY ALL
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM evaluated
)
SELECT model_name, row_number() OVER w - 1 AS point_no, threshold,
       (sum(bads) OVER w)::BIGINT AS tp, (sum(goods) OVER w)::BIGINT AS fp,
       tp / nullif(sum(bads) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(sum(goods) OVER (PARTITION BY model_name), 0) AS fpr,
       point_no <= 1 OR [bads, goods] IS DISTINCT FROM lead([bads, goods]) OVER w AS is_corner
FROM steps WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
"""

MODEL_LEADERBOARD = f"""{_EVALUATED_CTE}, ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM evaluated WINDOW w AS (PARTITION BY model_name ORDER BY default_prob)
), board AS (
    SELECT model_name, count(*) AS evaluated, sum(label)::BIGINT AS defaulters, avg((guess = label)::INT) AS accuracy,
           (avg(guess) FILTER (label = 1) + avg(1 - guess) FILTER (label = 0)) / 2 AS hard_label_auc,
           (sum(mean_rank * label) - defaulters * (defaulters + 1) / 2)
               / nullif(defaulters * sum(1 - label), 0) AS roc_auc
    FROM ranked GROUP BY model_name
)
SELECT *, roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM board
"""

CUTOFF_SWEEP = f"""{_EVALUATED_CTE}
SELECT model_name, cutoff_pct,
       count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 0) AS tn, count(*) FILTER (NOT flagged AND label = 1) AS fn,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_score, if(tp = 0, 0, tp / (tp + fn)) AS recall_score
FROM (
    SELECT *, default_prob >= cutoff_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_pct FROM evaluated)
)
GROUP BY model_name, cutoff_pct
"""

DEFAULT_RATE_BY_TIER = f"""{_EVALUATED_CTE}
SELECT model_name, tier_no, risk_category, count(*) FILTER (inside) AS evaluated,
       count(*) FILTER (inside AND label = 1) AS defaulters, avg(label) FILTER (inside) AS default_rate,
       avg(default_prob) FILTER (inside) AS avg_default_prob
FROM (SELECT *, default_prob > lo AND default_prob <= hi AS inside FROM evaluated JOIN {RISK_TIERS} ON true)
GROUP BY ALL
"""
