"""DuckDB reference query for the near-score linkage job."""

from zvirka.plans.scores_sql import PATTERNS_CTE, SUBJECTS

NEAR_SCORE_LINKAGE = f"""{PATTERNS_CTE},
compared AS (
    SELECT outid, entrant_row, t.scores AS a, e.scores AS b,
           [i FOR i IN range(1, 10) IF t.scores[i] IS DISTINCT FROM e.scores[i]] AS differing,
           [i FOR i IN range(1, 10) IF t.scores[i] = e.scores[i]] AS shared
    FROM (SELECT DISTINCT outid, scores FROM results ANTI JOIN entrants USING (pattern)) t,
         (FROM entrants ANTI JOIN results USING (pattern)) e)
SELECT outid, entrant_row, {list(SUBJECTS)}[differing[1]] AS subject,
       a[differing[1]] AS exam_score, b[differing[1]] AS admission_score
FROM compared WHERE len(differing) = 1 AND len(shared) >= 3
QUALIFY count(*) OVER (PARTITION BY outid) = 1 AND count(*) OVER (PARTITION BY entrant_row) = 1"""
