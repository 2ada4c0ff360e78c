"""Reference SQL for routing through the saved forest (trees of depth at most 3)."""

_FEATURES = [f"a{i}" for i in range(1, 16)]


def _value(feature_col: str, alias: str) -> str:
    cases = " ".join(f"WHEN '{f}' THEN {alias}.{f}" for f in _FEATURES)
    return f"CAST(CASE {feature_col} {cases} END AS VARCHAR)"


APPS = """
apps AS (SELECT app_id, label, a1, CAST(a2 AS VARCHAR) AS a2, CAST(a3 AS VARCHAR) AS a3, a4, a5, a6, a7,
                CAST(a8 AS VARCHAR) AS a8, a9, a10, CAST(a11 AS VARCHAR) AS a11, a12, a13,
                CAST(a14 AS VARCHAR) AS a14, CAST(a15 AS VARCHAR) AS a15
         FROM (SELECT * REPLACE (CASE WHEN a1 = '?' THEN NULL ELSE a1 END AS a1, CASE WHEN a4 = '?' THEN NULL ELSE a4 END AS a4,
                                 CASE WHEN a5 = '?' THEN NULL ELSE a5 END AS a5, CASE WHEN a6 = '?' THEN NULL ELSE a6 END AS a6,
                                 CASE WHEN a7 = '?' THEN NULL ELSE a7 END AS a7),
                      row_number() OVER (PARTITION BY app_id ORDER BY app_id) AS rn_ FROM credit_applications) WHERE rn_ = 1)
"""

_ROUTE = f"""
{APPS},
roots AS (SELECT tree_id, node_id FROM forest_nodes WHERE depth = 0),
l0 AS (SELECT a.*, r.tree_id, r.node_id AS n0 FROM apps a, roots r),
s0 AS (SELECT l.*, f.split_feature AS f0, f.prediction AS p0 FROM l0 l JOIN forest_nodes f ON f.tree_id = l.tree_id AND f.node_id = l.n0),
l1 AS (SELECT s.*, c.node_id AS n1 FROM s0 s LEFT JOIN forest_nodes c
       ON c.tree_id = s.tree_id AND c.parent_id = s.n0 AND c.branch_value = {_value("s.f0", "s")}),
s1 AS (SELECT l.*, f.split_feature AS f1, f.prediction AS p1 FROM l1 l LEFT JOIN forest_nodes f ON f.tree_id = l.tree_id AND f.node_id = l.n1),
l2 AS (SELECT s.*, c.node_id AS n2 FROM s1 s LEFT JOIN forest_nodes c
       ON c.tree_id = s.tree_id AND c.parent_id = s.n1 AND c.branch_value = {_value("s.f1", "s")}),
s2 AS (SELECT l.*, f.split_feature AS f2, f.prediction AS p2 FROM l2 l LEFT JOIN forest_nodes f ON f.tree_id = l.tree_id AND f.node_id = l.n2),
l3 AS (SELECT s.*, c.node_id AS n3 FROM s2 s LEFT JOIN forest_nodes c
       ON c.tree_id = s.tree_id AND c.parent_id = s.n2 AND c.branch_value = {_value("s.f2", "s")}),
s3 AS (SELECT l.*, f.prediction AS p3 FROM l3 l LEFT JOIN forest_nodes f ON f.tree_id = l.tree_id AND f.node_id = l.n3),
routed AS (SELECT app_id, label, tree_id,
                  CASE WHEN f0 IS NULL THEN n0 WHEN n1 IS NULL THEN NULL WHEN f1 IS NULL THEN n1
                       WHEN n2 IS NULL THEN NULL WHEN f2 IS NULL THEN n2 ELSE n3 END AS leaf_id,
                  CASE WHEN f0 IS NULL THEN p0 WHEN n1 IS NULL THEN NULL WHEN f1 IS NULL THEN p1
                       WHEN n2 IS NULL THEN NULL WHEN f2 IS NULL THEN p2 ELSE p3 END AS prediction
           FROM s3)
"""

PREDICT_TREE_SQL = f"WITH {_ROUTE} SELECT app_id, tree_id, leaf_id, prediction FROM routed"

SCORE_CREDIT_FOREST_SQL = f"""
WITH {_ROUTE},
v AS (SELECT app_id, label, CAST(count_if(prediction = '+') AS INT) AS votes_plus, CAST(count_if(prediction = '-') AS INT) AS votes_minus,
             CAST(count_if(prediction IS NULL) AS INT) AS abstained FROM routed GROUP BY ALL)
SELECT *, CASE WHEN votes_plus + votes_minus = 0 THEN NULL WHEN votes_plus >= votes_minus THEN '+' ELSE '-' END AS prediction,
       coalesce(CASE WHEN votes_plus + votes_minus = 0 THEN NULL WHEN votes_plus >= votes_minus THEN '+' ELSE '-' END = label, false) AS correct
FROM v
"""

EXPORT_TREE_RULES_SQL = """
SELECT tree_id, node_id, depth, prediction,
       array_to_string(list_transform(string_split(node_id, '/')[2:], lambda step: regexp_replace(step, '=', ' = ')), ' AND ') AS rule
FROM forest_nodes WHERE split_feature IS NULL
"""

FOREST_SPLIT_USAGE_SQL = """
SELECT split_feature AS feature, depth, count(*) AS n_nodes, count(DISTINCT tree_id) AS n_trees,
       count(DISTINCT tree_id) / (SELECT count(DISTINCT tree_id) FROM forest_nodes) AS share_of_trees
FROM forest_nodes WHERE split_feature IS NOT NULL GROUP BY ALL
"""
