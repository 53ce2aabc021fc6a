r"""SQL (DuckDB dialect) stating what each deterministic job returns.

Each statement runs over views named ``feed_primary``, ``feed_secondary_raw`` and
``target_brands`` and is an independent, single-machine restatement of a job's rules; the
tests run both and compare. Jobs whose answer depends on a trained model or an estimate
have no statement here.

The statements share common table expressions, composed below from named pieces.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared pieces

PRIMARY_ROWS = r"""prim AS (
  SELECT split, party_id, brand_name, txn, mcc, extract_ts, source_file
  FROM feed_primary
  WHERE party_id IS NOT NULL AND brand_name IS NOT NULL AND txn IS NOT NULL)"""

SECONDARY_LINES = r"""sec_fields AS (
  SELECT source_file, line_no, value, split, extract_ts,
         string_split(value, ',') AS f,
         split_part(value, ',', 1) = 'party_id' AS is_header
  FROM feed_secondary_raw),
sec_class AS (
  SELECT *,
         CASE WHEN is_header THEN NULL
              WHEN len(f) <> 3 THEN 'field_count'
              WHEN NOT regexp_full_match(f[3], '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'bad_count'
         END AS reason
  FROM sec_fields),
sec AS (
  SELECT split, f[1] AS party_id, f[2] AS brand_name,
         CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS txn,
         source_file, line_no, extract_ts, value
  FROM sec_class
  WHERE NOT is_header AND reason IS NULL)"""

ALL_ROWS = r"""rows_all AS (
  SELECT 'primary' AS feed, split, party_id, brand_name, txn, extract_ts, source_file FROM prim
  UNION ALL
  SELECT 'secondary', split, party_id, brand_name, txn, extract_ts, source_file FROM sec)"""

PAIRS = r"""pairs AS (
  SELECT split, party_id, brand_name, sum(txn) AS txn FROM rows_all
  GROUP BY split, party_id, brand_name)"""

DICTIONARIES = r"""cust_dict AS (
  SELECT party_id, CAST(row_number() OVER (ORDER BY party_id) AS INTEGER) AS cust_id
  FROM (SELECT DISTINCT party_id FROM prim WHERE split = 'train')),
brand_dict AS (
  SELECT brand_name, CAST(row_number() OVER (ORDER BY brand_name) AS INTEGER) AS brand_id
  FROM (SELECT DISTINCT brand_name FROM prim WHERE split = 'train'))"""

ENCODED = r"""encoded AS (
  SELECT p.split, c.cust_id, b.brand_id, p.txn
  FROM pairs p JOIN cust_dict c USING (party_id) JOIN brand_dict b USING (brand_name))"""

TARGETS = r"""targets AS (
  SELECT brand_name, brand_id FROM brand_dict
  WHERE brand_name IN (SELECT brand_name FROM target_brands WHERE brand_name IS NOT NULL)),
n_targets AS (SELECT count(*) AS n FROM targets)"""

# The brand threshold: the smallest total with at least 25% of brands at or below it, i.e.
# the ceil(0.25 n)-th smallest total, computed with integer arithmetic.
BRAND_FILTER = r"""totals AS (
  SELECT brand_id, sum(txn) AS total_txn FROM encoded WHERE split = 'train' GROUP BY brand_id),
thr AS (
  SELECT total_txn AS t FROM (
    SELECT total_txn, row_number() OVER (ORDER BY total_txn, brand_id) AS rn,
           count(*) OVER () AS n
    FROM totals)
  WHERE rn = (n * 25 + 99) // 100),
kept AS (
  SELECT brand_id FROM totals WHERE total_txn > (SELECT t FROM thr)
  UNION
  SELECT brand_id FROM targets),
bf AS (SELECT * FROM encoded WHERE brand_id IN (SELECT brand_id FROM kept))"""

CUSTOMER_FILTER = r"""activity AS (
  SELECT cust_id, count(*) AS n_brands FROM bf WHERE split = 'train' GROUP BY cust_id),
flags AS (SELECT cust_id, n_brands, n_brands > 3 AS selected FROM activity),
filtered AS (
  SELECT * FROM bf WHERE cust_id IN (SELECT cust_id FROM flags WHERE selected))"""

# Stand-in factors: customer component j = ((c*(7+6j) + 3j) mod 101) - 50, brand component
# j = ((b*(11+4j) + 5j) mod 97) - 48, for j = 0..3.
RANKING = r"""cvec AS (
  SELECT cust_id,
         (cust_id * 7 + 0) % 101 - 50 AS c0, (cust_id * 13 + 3) % 101 - 50 AS c1,
         (cust_id * 19 + 6) % 101 - 50 AS c2, (cust_id * 25 + 9) % 101 - 50 AS c3
  FROM (SELECT DISTINCT cust_id FROM filtered WHERE split = 'train')),
bvec AS (
  SELECT brand_id,
         (brand_id * 11 + 0) % 97 - 48 AS b0, (brand_id * 15 + 5) % 97 - 48 AS b1,
         (brand_id * 19 + 10) % 97 - 48 AS b2, (brand_id * 23 + 15) % 97 - 48 AS b3
  FROM (SELECT DISTINCT brand_id FROM filtered WHERE split = 'train')),
cand AS (SELECT * FROM bvec WHERE brand_id IN (SELECT brand_id FROM targets)),
scored AS (
  SELECT c.cust_id, b.brand_id,
         CAST(c0 * b0 + c1 * b1 + c2 * b2 + c3 * b3 AS DOUBLE) AS score
  FROM cvec c CROSS JOIN cand b),
ranked AS (
  SELECT cust_id, brand_id, score,
         CAST(row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, brand_id) - 1
              AS INTEGER) AS pos
  FROM scored)"""

EVALUATION = r"""holdout AS (
  SELECT cust_id, brand_id, txn FROM filtered
  WHERE split = 'valid' AND brand_id IN (SELECT brand_id FROM targets)),
positions AS (
  SELECT h.cust_id, h.brand_id, r.pos
  FROM holdout h LEFT JOIN ranked r USING (cust_id, brand_id)
  WHERE h.cust_id IN (SELECT cust_id FROM cvec)),
pct AS (
  SELECT cust_id, avg(pos) / (SELECT n FROM n_targets) AS pct_rank,
         count(*) FILTER (WHERE pos IS NULL) AS n_unranked
  FROM positions GROUP BY cust_id),
train_pos AS (
  SELECT cust_id, brand_id,
         row_number() OVER (PARTITION BY cust_id ORDER BY txn, brand_id) - 1 AS list_pos
  FROM filtered WHERE split = 'train'),
bpos AS (
  SELECT h.cust_id, h.brand_id,
         COALESCE(CAST(t.list_pos AS DOUBLE), (SELECT n FROM n_targets) / 2.0) AS pos
  FROM holdout h LEFT JOIN train_pos t USING (cust_id, brand_id)
  WHERE h.cust_id IN (SELECT cust_id FROM filtered WHERE split = 'train')),
base AS (
  SELECT cust_id, avg(pos) / (SELECT n FROM n_targets) AS pct_rank FROM bpos GROUP BY cust_id)"""

COHORT = r"""ttarg AS (
  SELECT cust_id, brand_id FROM filtered
  WHERE split = 'train' AND brand_id IN (SELECT brand_id FROM targets)),
coh AS (
  SELECT DISTINCT cust_id FROM holdout
  WHERE cust_id IN (SELECT cust_id FROM cvec) AND cust_id IN (SELECT cust_id FROM ttarg)),
cutoffs AS (SELECT unnest([1, 3, 5, 8, 10, 12, 15, 20, 30, 50, 100, 200]) AS k),
lab AS (
  SELECT h.cust_id, h.brand_id, CAST(c.k AS INTEGER) AS k, r.pos,
         t.cust_id IS NOT NULL AS is_repeat, COALESCE(r.pos < c.k, false) AS is_hit
  FROM holdout h
  JOIN coh USING (cust_id)
  LEFT JOIN ranked r USING (cust_id, brand_id)
  LEFT JOIN ttarg t USING (cust_id, brand_id)
  CROSS JOIN cutoffs c)"""

COHORT_WITHOUT_HISTORY = COHORT.replace(
    "WHERE cust_id IN (SELECT cust_id FROM cvec) AND cust_id IN (SELECT cust_id FROM ttarg)",
    "WHERE cust_id IN (SELECT cust_id FROM cvec)")


def _rates(all_guard: str) -> str:
    return rf"""rates AS (
  SELECT cust_id, k,
         CASE WHEN count(*) FILTER (WHERE NOT is_repeat) > 0 THEN
           CAST(count(*) FILTER (WHERE NOT is_repeat AND is_hit) AS DOUBLE)
           / count(*) FILTER (WHERE NOT is_repeat) END AS new_rate,
         CASE WHEN count(*) FILTER (WHERE is_repeat) > 0 THEN
           CAST(count(*) FILTER (WHERE is_repeat AND is_hit) AS DOUBLE)
           / count(*) FILTER (WHERE is_repeat) END AS repeat_rate,
         CASE WHEN {all_guard} > 0 THEN
           CAST(count(*) FILTER (WHERE is_hit) AS DOUBLE) / count(*) END AS all_rate
  FROM lab GROUP BY cust_id, k)"""


RATES = _rates("count(*) FILTER (WHERE is_repeat)")
RATES_UNGUARDED = _rates("count(*)")

CURVE = r"""SELECT k, avg(new_rate) AS new_rate, avg(repeat_rate) AS repeat_rate,
       avg(all_rate) AS all_rate, count(new_rate) AS n_new, count(repeat_rate) AS n_repeat,
       count(all_rate) AS n_all
FROM rates GROUP BY k"""


def _with(*pieces: str) -> str:
    return "WITH " + ",\n".join(pieces) + "\n"


BASE = (PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS, PAIRS, DICTIONARIES, ENCODED)
FILTERED = BASE + (TARGETS, BRAND_FILTER, CUSTOMER_FILTER)
RANKED = FILTERED + (RANKING,)
EVALUATED = RANKED + (EVALUATION,)

# ----------------------------------------------------------------- sources

READ_PRIMARY_FEED_SQL = _with(PRIMARY_ROWS) + "SELECT split, party_id, brand_name, txn FROM prim"

PARSE_SECONDARY_FEED_SQL = _with(SECONDARY_LINES) + \
    "SELECT split, party_id, brand_name, txn, source_file, line_no FROM sec"

QUARANTINE_REPORT_SQL = _with(SECONDARY_LINES) + r"""
SELECT 'primary' AS feed, split, CAST(NULL AS VARCHAR) AS source_file,
       CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS VARCHAR) AS value, 'null_field' AS reason
FROM feed_primary WHERE party_id IS NULL OR brand_name IS NULL OR txn IS NULL
UNION ALL
SELECT 'secondary', split, source_file, line_no, value, reason
FROM sec_class WHERE NOT is_header AND reason IS NOT NULL"""

# ----------------------------------------------------------------- matrix

PAIR_TOTALS_SQL = _with(*BASE[:4]) + "SELECT split, party_id, brand_name, txn FROM pairs"

CUSTOMER_DICTIONARY_SQL = _with(PRIMARY_ROWS, DICTIONARIES) + \
    "SELECT party_id, cust_id FROM cust_dict"

BRAND_DICTIONARY_SQL = _with(PRIMARY_ROWS, DICTIONARIES) + \
    "SELECT brand_name, brand_id FROM brand_dict"

PREPARE_INTERACTIONS_SQL = _with(*BASE) + "SELECT split, cust_id, brand_id, txn FROM encoded"

UNENCODABLE_PAIRS_SQL = _with(*BASE) + r"""
SELECT p.split, p.party_id, p.brand_name, p.txn,
       CASE WHEN c.cust_id IS NULL AND b.brand_id IS NULL THEN 'unknown_both'
            WHEN c.cust_id IS NULL THEN 'unknown_party' ELSE 'unknown_brand' END AS reason
FROM pairs p LEFT JOIN cust_dict c USING (party_id) LEFT JOIN brand_dict b USING (brand_name)
WHERE c.cust_id IS NULL OR b.brand_id IS NULL"""

# ----------------------------------------------------------------- filters

RESOLVE_TARGETS_SQL = _with(*BASE, TARGETS) + "SELECT brand_name, brand_id FROM targets"

BRAND_TOTALS_SQL = _with(*BASE, TARGETS, BRAND_FILTER) + r"""
SELECT t.brand_id, b.brand_name, t.total_txn FROM totals t JOIN brand_dict b USING (brand_id)"""

FREQUENT_BRANDS_SQL = _with(*BASE, TARGETS, BRAND_FILTER) + r"""
SELECT brand_id, total_txn, (SELECT t FROM thr) AS threshold FROM totals
WHERE total_txn > (SELECT t FROM thr)"""

KEPT_BRANDS_SQL = _with(*BASE, TARGETS, BRAND_FILTER) + r"""
SELECT k.brand_id, b.brand_name,
       k.brand_id IN (SELECT brand_id FROM totals WHERE total_txn > (SELECT t FROM thr))
         AS is_frequent,
       k.brand_id IN (SELECT brand_id FROM targets) AS is_target
FROM kept k JOIN brand_dict b USING (brand_id)"""

BRAND_FILTER_STAGE_SQL = _with(*BASE, TARGETS, BRAND_FILTER) + \
    "SELECT split, cust_id, brand_id, txn FROM bf"

BRAND_FILTER_SUMMARY_SQL = _with(*BASE, TARGETS, BRAND_FILTER) + r"""
SELECT (SELECT count(*) FROM totals) AS n_brands, (SELECT count(*) FROM kept) AS n_kept,
       (SELECT n FROM n_targets) AS n_targets, (SELECT t FROM thr) AS threshold,
       (SELECT count(*) FROM bf WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM bf WHERE split = 'valid') AS n_valid"""

CUSTOMER_ACTIVITY_SQL = _with(*FILTERED) + "SELECT cust_id, n_brands FROM activity"

CUSTOMER_ACTIVITY_BY_TXN_SQL = _with(*FILTERED) + r"""
SELECT cust_id, sum(txn) AS total_txn FROM bf WHERE split = 'train' GROUP BY cust_id"""

SPLIT_CUSTOMERS_SQL = _with(*FILTERED) + "SELECT cust_id, n_brands, selected FROM flags"

CUSTOMER_FILTER_STAGE_SQL = _with(*FILTERED) + \
    "SELECT split, cust_id, brand_id, txn FROM filtered"

CUSTOMER_FILTER_SUMMARY_SQL = _with(*FILTERED) + r"""
SELECT (SELECT count(*) FROM flags) AS n_customers,
       (SELECT count(*) FROM flags WHERE selected) AS n_selected,
       (SELECT count(*) FROM flags WHERE NOT selected) AS n_excluded,
       (SELECT count(*) FROM filtered WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM filtered WHERE split = 'valid') AS n_valid"""

REPORT_CUSTOMER_LISTS_SQL = _with(*FILTERED) + r"""
SELECT 'all' AS report, cust_id, n_brands FROM flags
UNION ALL
SELECT 'selected', cust_id, n_brands FROM flags WHERE selected"""

CUSTOMER_BREADTH_HISTOGRAM_SQL = _with(*FILTERED) + r"""
SELECT n_brands, n_customers,
       sum(n_customers) OVER (ORDER BY n_brands DESC) AS n_at_least
FROM (SELECT n_brands, count(*) AS n_customers FROM activity GROUP BY n_brands)"""

STAGE_MATRIX_STATS_SQL = _with(*FILTERED) + r"""
SELECT stage, split, count(*) AS n_rows, count(DISTINCT cust_id) AS n_customers,
       count(DISTINCT brand_id) AS n_brands, sum(txn) AS total_txn,
       count(*) / (CAST(count(DISTINCT cust_id) AS DOUBLE) * count(DISTINCT brand_id)) AS density
FROM (SELECT 'encoded' AS stage, * FROM encoded
      UNION ALL SELECT 'brand_filtered', * FROM bf
      UNION ALL SELECT 'filtered', * FROM filtered)
GROUP BY stage, split"""

INTERACTIONS_TEXT_ROUNDTRIP_SQL = CUSTOMER_FILTER_STAGE_SQL

LOG_RATINGS_SQL = _with(*FILTERED) + r"""
SELECT cust_id, brand_id, ln(1 + 10000 * txn) AS rating
FROM filtered WHERE split = 'train' AND txn > -0.0001"""

# ----------------------------------------------------------------- ranking

TARGET_FACTORS_SQL = _with(*RANKED) + r"""
SELECT brand_id, [CAST(b0 AS DOUBLE), b1, b2, b3] AS features FROM cand"""

RANK_TARGET_BRANDS_SQL = _with(*RANKED) + "SELECT cust_id, brand_id, score, pos FROM ranked"

TOP_K_TARGETS_SQL = _with(*RANKED) + r"""
SELECT r.cust_id, r.pos, r.brand_id, t.brand_name, r.score
FROM ranked r JOIN targets t USING (brand_id) WHERE r.pos < 10"""

TARGET_AUDIENCE_SIZES_SQL = _with(*RANKED) + r"""
SELECT c.brand_id, t.brand_name,
       count(r.pos) FILTER (WHERE r.pos = 0) AS n_first,
       count(r.pos) FILTER (WHERE r.pos < 3) AS n_top3,
       count(r.pos) FILTER (WHERE r.pos < 10) AS n_top10
FROM cand c JOIN targets t USING (brand_id) LEFT JOIN ranked r USING (brand_id)
GROUP BY c.brand_id, t.brand_name"""

RECOMMEND_TARGETS_FROM_FEEDS_SQL = _with(*RANKED) + r"""
SELECT c.party_id, t.brand_name, r.pos, r.score
FROM ranked r JOIN cust_dict c USING (cust_id) JOIN targets t USING (brand_id)"""

RANKING_TEXT_ROUNDTRIP_SQL = _with(*RANKED) + r"""
SELECT cust_id, list(brand_id ORDER BY pos) AS brand_ids FROM ranked GROUP BY cust_id"""

# ----------------------------------------------------------------- evaluation

HOLDOUT_TARGET_ROWS_SQL = _with(*EVALUATED) + "SELECT cust_id, brand_id, txn FROM holdout"

HOLDOUT_POSITIONS_SQL = _with(*EVALUATED) + "SELECT cust_id, brand_id, pos FROM positions"

CUSTOMER_PERCENTILE_RANK_SQL = _with(*EVALUATED) + \
    "SELECT cust_id, pct_rank, n_unranked FROM pct"

BASELINE_POSITIONS_SQL = _with(*EVALUATED) + "SELECT cust_id, brand_id, pos FROM bpos"

CUSTOMER_BASELINE_RANK_SQL = _with(*EVALUATED) + "SELECT cust_id, pct_rank FROM base"

PERCENTILE_RANK_REPORT_SQL = _with(*EVALUATED) + r"""
SELECT (SELECT avg(pct_rank) FROM pct) AS mean_rank,
       (SELECT avg(pct_rank) FROM base) AS baseline_mean_rank,
       (SELECT count(*) FROM pct) AS n_customers,
       (SELECT COALESCE(sum(n_unranked), 0) FROM pct) AS n_unranked"""

HISTORY_LISTS_SQL = _with(*EVALUATED) + r"""
SELECT 'train' AS split, cust_id, list(brand_id ORDER BY txn, brand_id) AS brand_ids
FROM filtered WHERE split = 'train' GROUP BY cust_id
UNION ALL
SELECT 'valid', cust_id, list(brand_id ORDER BY txn, brand_id) FROM holdout GROUP BY cust_id"""

DESCENDING_BASELINE_RANK_SQL = _with(*EVALUATED) + r"""
, dpos AS (
  SELECT cust_id, brand_id,
         row_number() OVER (PARTITION BY cust_id ORDER BY txn DESC, brand_id) - 1 AS list_pos
  FROM filtered WHERE split = 'train')
SELECT h.cust_id,
       avg(COALESCE(CAST(d.list_pos AS DOUBLE), (SELECT n FROM n_targets) / 2.0))
         / (SELECT n FROM n_targets) AS pct_rank
FROM holdout h LEFT JOIN dpos d USING (cust_id, brand_id)
WHERE h.cust_id IN (SELECT cust_id FROM filtered WHERE split = 'train')
GROUP BY h.cust_id"""

TARGET_ONLY_BASELINE_RANK_SQL = _with(*EVALUATED) + r"""
, tpos AS (
  SELECT cust_id, brand_id,
         row_number() OVER (PARTITION BY cust_id ORDER BY txn, brand_id) - 1 AS list_pos
  FROM filtered WHERE split = 'train' AND brand_id IN (SELECT brand_id FROM targets))
SELECT h.cust_id,
       avg(COALESCE(CAST(p.list_pos AS DOUBLE), (SELECT n FROM n_targets) / 2.0))
         / (SELECT n FROM n_targets) AS pct_rank
FROM holdout h LEFT JOIN tpos p USING (cust_id, brand_id)
WHERE h.cust_id IN (SELECT cust_id FROM filtered WHERE split = 'train')
GROUP BY h.cust_id"""

POPULARITY_BASELINE_RANK_SQL = _with(*EVALUATED) + r"""
, pop AS (
  SELECT t.brand_id,
         row_number() OVER (ORDER BY s.total IS NULL, s.total DESC, t.brand_id) - 1 AS pos
  FROM targets t LEFT JOIN (
    SELECT brand_id, sum(txn) AS total FROM filtered
    WHERE split = 'train' GROUP BY brand_id) s USING (brand_id))
SELECT avg(pct_rank) AS mean_rank, count(*) AS n_customers FROM (
  SELECT h.cust_id, avg(p.pos) / (SELECT n FROM n_targets) AS pct_rank
  FROM holdout h JOIN pop p USING (brand_id) GROUP BY h.cust_id)"""

PERCENTILE_RANK_BY_ACTIVITY_SQL = _with(*EVALUATED) + r"""
SELECT band, count(*) AS n_customers, avg(p.pct_rank) AS mean_rank,
       avg(b.pct_rank) AS baseline_mean_rank
FROM (SELECT p.*, CASE WHEN f.n_brands >= 20 THEN '20+' WHEN f.n_brands >= 10 THEN '10-19'
                       WHEN f.n_brands >= 6 THEN '6-9' WHEN f.n_brands >= 4 THEN '4-5' END AS band
      FROM pct p LEFT JOIN flags f USING (cust_id)) p
LEFT JOIN base b USING (cust_id)
GROUP BY band"""

UNRANKED_HOLDOUT_TARGETS_SQL = _with(*EVALUATED) + r"""
SELECT h.brand_id, t.brand_name, count(*) AS n_customers
FROM holdout h JOIN targets t USING (brand_id)
WHERE h.brand_id NOT IN (SELECT brand_id FROM bvec)
GROUP BY h.brand_id, t.brand_name"""

EVALUATION_COHORT_SQL = _with(*EVALUATED, COHORT) + r"""
SELECT c.cust_id,
       (SELECT list(brand_id ORDER BY brand_id) FROM holdout h WHERE h.cust_id = c.cust_id)
         AS valid_ids,
       (SELECT list(brand_id ORDER BY pos) FROM ranked r WHERE r.cust_id = c.cust_id)
         AS ranked_ids,
       (SELECT list(brand_id ORDER BY brand_id) FROM ttarg t WHERE t.cust_id = c.cust_id)
         AS train_ids
FROM coh c"""

LABEL_HOLDOUT_SQL = _with(*EVALUATED, COHORT) + \
    "SELECT cust_id, brand_id, k, pos, is_repeat, is_hit FROM lab"

CUSTOMER_HIT_RATES_SQL = _with(*EVALUATED, COHORT, RATES) + \
    "SELECT cust_id, k, new_rate, repeat_rate, all_rate FROM rates"

HIT_RATE_REPORT_SQL = _with(*EVALUATED, COHORT, RATES) + CURVE

HIT_RATE_CURVE_UNGUARDED_SQL = _with(*EVALUATED, COHORT, RATES_UNGUARDED) + CURVE

HIT_RATE_CURVE_WITHOUT_HISTORY_SQL = _with(*EVALUATED, COHORT_WITHOUT_HISTORY, RATES) + CURVE

RESUME_STAGED_RUN_SQL = HIT_RATE_REPORT_SQL

PER_BRAND_HIT_RATE_SQL = _with(*EVALUATED, COHORT) + r"""
SELECT brand_id, k, n_holdout, n_new, n_hit, CAST(n_hit AS DOUBLE) / n_holdout AS hit_rate
FROM (SELECT brand_id, k, count(*) AS n_holdout, count(*) FILTER (WHERE NOT is_repeat) AS n_new,
             count(*) FILTER (WHERE is_hit) AS n_hit
      FROM lab GROUP BY brand_id, k)"""

EVALUATION_COVERAGE_SQL = _with(*EVALUATED, COHORT) + r"""
SELECT (SELECT count(DISTINCT party_id) FROM pairs WHERE split = 'valid') AS n_valid_parties,
       (SELECT count(DISTINCT cust_id) FROM encoded WHERE split = 'valid') AS n_valid_encoded,
       (SELECT count(DISTINCT cust_id) FROM filtered WHERE split = 'valid') AS n_valid_filtered,
       (SELECT count(DISTINCT cust_id) FROM holdout) AS n_holdout,
       (SELECT count(DISTINCT cust_id) FROM holdout WHERE cust_id IN (SELECT cust_id FROM cvec))
         AS n_ranked,
       (SELECT count(*) FROM coh) AS n_cohort,
       (SELECT count(DISTINCT cust_id) FROM lab WHERE NOT is_repeat) AS n_with_new,
       (SELECT count(DISTINCT cust_id) FROM lab WHERE is_repeat) AS n_with_repeat,
       (SELECT count(*) FROM positions WHERE pos IS NULL) AS n_unranked_rows"""

# ----------------------------------------------------------------- audits

FEED_QUALITY_REPORT_SQL = _with(SECONDARY_LINES) + r"""
, pq AS (
  SELECT source_file, max(split) AS split, count(*) AS n_input, 0 AS n_header,
         count(*) FILTER (WHERE party_id IS NULL OR brand_name IS NULL OR txn IS NULL)
           AS n_malformed,
         count(*) FILTER (WHERE party_id IS NOT NULL AND brand_name IS NOT NULL
                          AND txn IS NOT NULL) AS n_wellformed,
         COALESCE(sum(txn) FILTER (WHERE party_id IS NOT NULL AND brand_name IS NOT NULL), 0)
           AS txn_total
  FROM feed_primary GROUP BY source_file),
pd AS (
  SELECT source_file, count(*) AS n_distinct FROM (
    SELECT DISTINCT party_id, mcc, brand_name, txn, split, extract_ts, source_file
    FROM feed_primary
    WHERE party_id IS NOT NULL AND brand_name IS NOT NULL AND txn IS NOT NULL)
  GROUP BY source_file),
sq AS (
  SELECT source_file, max(split) AS split, count(*) AS n_input,
         count(*) FILTER (WHERE is_header) AS n_header,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
         count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS n_wellformed,
         count(DISTINCT value) FILTER (WHERE NOT is_header AND reason IS NULL) AS n_distinct
  FROM sec_class GROUP BY source_file),
st AS (SELECT source_file, sum(txn) AS txn_total FROM sec GROUP BY source_file)
SELECT 'primary' AS feed, pq.source_file, pq.split, pq.n_input, pq.n_header, pq.n_malformed,
       pq.n_wellformed, pq.n_wellformed - COALESCE(pd.n_distinct, 0) AS n_repeated, pq.txn_total
FROM pq LEFT JOIN pd USING (source_file)
UNION ALL
SELECT 'secondary', sq.source_file, sq.split, sq.n_input, sq.n_header, sq.n_malformed,
       sq.n_wellformed, sq.n_wellformed - sq.n_distinct, COALESCE(st.txn_total, 0)
FROM sq LEFT JOIN st USING (source_file)"""

DUPLICATE_FEED_ROWS_SQL = r"""
SELECT party_id, mcc, brand_name, txn, split, extract_ts, source_file, count(*) AS n_copies
FROM feed_primary
GROUP BY party_id, mcc, brand_name, txn, split, extract_ts, source_file
HAVING count(*) >= 2"""

_CLOSE = r"""CASE WHEN split = 'train' THEN TIMESTAMP '2025-10-04 00:00:00'
                  WHEN split = 'valid' THEN TIMESTAMP '2026-01-04 00:00:00' END"""

LATE_ARRIVALS_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS) + rf"""
SELECT feed, split, count(*) AS n_rows,
       count(*) FILTER (WHERE extract_ts >= {_CLOSE}) AS n_late,
       COALESCE(sum(txn) FILTER (WHERE extract_ts >= {_CLOSE}), 0) AS txn_late,
       max(extract_ts) AS max_extract_ts
FROM rows_all GROUP BY feed, split"""

TRAIN_SNAPSHOT_AS_OF_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS) + r"""
SELECT party_id, brand_name, sum(txn) AS txn FROM rows_all
WHERE split = 'train' AND extract_ts < TIMESTAMP '2025-10-04 00:00:00'
GROUP BY party_id, brand_name"""

BRAND_NAME_VARIANTS_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS) + r"""
SELECT norm_name, list_sort(list(brand_name)) AS spellings, sum(n) AS n_rows
FROM (SELECT brand_name, count(*) AS n,
             lower(regexp_replace(regexp_replace(brand_name, '^\s+|\s+$', '', 'g'),
                                  '\s+', ' ', 'g')) AS norm_name
      FROM rows_all GROUP BY brand_name)
GROUP BY norm_name HAVING count(*) >= 2"""

SECONDARY_ONLY_ENTITIES_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, DICTIONARIES) + r"""
SELECT 'party' AS kind, party_id AS value, count(*) AS n_lines, sum(txn) AS txn_total
FROM sec WHERE party_id NOT IN (SELECT party_id FROM cust_dict) GROUP BY party_id
UNION ALL
SELECT 'brand', brand_name, count(*), sum(txn)
FROM sec WHERE brand_name NOT IN (SELECT brand_name FROM brand_dict) GROUP BY brand_name"""

FEED_RECONCILIATION_SQL = _with(*BASE) + r"""
SELECT s.split,
       COALESCE((SELECT sum(txn) FROM rows_all r WHERE r.split = s.split AND feed = 'primary'), 0)
         AS primary_txn,
       COALESCE((SELECT sum(txn) FROM rows_all r WHERE r.split = s.split AND feed = 'secondary'),
                0) AS secondary_txn,
       (SELECT count(*) FROM pairs p WHERE p.split = s.split) AS n_pairs,
       (SELECT count(*) FROM encoded e WHERE e.split = s.split) AS n_encoded,
       COALESCE((SELECT sum(txn) FROM encoded e WHERE e.split = s.split), 0) AS encoded_txn,
       COALESCE((SELECT sum(p.txn) FROM pairs p
                 WHERE p.split = s.split
                   AND (p.party_id NOT IN (SELECT party_id FROM cust_dict)
                        OR p.brand_name NOT IN (SELECT brand_name FROM brand_dict))), 0)
         AS lost_txn
FROM (SELECT DISTINCT split FROM rows_all) s"""

SPLIT_OVERLAP_SQL = _with(*BASE) + r"""
, vp AS (SELECT party_id, sum(txn) AS txn FROM pairs WHERE split = 'valid' GROUP BY party_id),
vb AS (SELECT brand_name, sum(txn) AS txn FROM pairs WHERE split = 'valid' GROUP BY brand_name)
SELECT 'party' AS kind, count(*) AS n_valid,
       count(*) FILTER (WHERE party_id IN (SELECT party_id FROM cust_dict)) AS n_known,
       count(*) FILTER (WHERE party_id NOT IN (SELECT party_id FROM cust_dict)) AS n_new,
       COALESCE(sum(txn) FILTER (WHERE party_id NOT IN (SELECT party_id FROM cust_dict)), 0)
         AS new_txn
FROM vp
UNION ALL
SELECT 'brand', count(*),
       count(*) FILTER (WHERE brand_name IN (SELECT brand_name FROM brand_dict)),
       count(*) FILTER (WHERE brand_name NOT IN (SELECT brand_name FROM brand_dict)),
       COALESCE(sum(txn) FILTER (WHERE brand_name NOT IN (SELECT brand_name FROM brand_dict)), 0)
FROM vb"""

BRAND_MCC_MIX_SQL = _with(PRIMARY_ROWS) + r"""
, per_code AS (
  SELECT brand_name, mcc, sum(txn) AS txn FROM prim WHERE mcc IS NOT NULL
  GROUP BY brand_name, mcc),
ranked_codes AS (
  SELECT *, row_number() OVER (PARTITION BY brand_name ORDER BY txn DESC, mcc) AS rn,
         count(*) OVER (PARTITION BY brand_name) AS n_mcc,
         sum(txn) OVER (PARTITION BY brand_name) AS total
  FROM per_code)
SELECT brand_name, n_mcc, mcc AS top_mcc,
       CASE WHEN total > 0 THEN txn / total END AS top_share
FROM ranked_codes WHERE rn = 1"""

TOP_BRANDS_BY_CUSTOMERS_SQL = _with(*BASE[:4]) + r"""
SELECT CAST(rank AS INTEGER) AS rank, brand_name, n_parties, total_txn FROM (
  SELECT brand_name, n_parties, total_txn,
         row_number() OVER (ORDER BY n_parties DESC, total_txn DESC, brand_name) AS rank
  FROM (SELECT brand_name, count(DISTINCT party_id) AS n_parties, sum(txn) AS total_txn
        FROM pairs WHERE split = 'train' GROUP BY brand_name))
WHERE rank <= 20"""

EXPORT_DICTIONARY_TEXT_SQL = _with(PRIMARY_ROWS, DICTIONARIES) + r"""
SELECT 'customer' AS kind, party_id || ';' || cust_id AS line FROM cust_dict
UNION ALL
SELECT 'brand', brand_name || ';' || brand_id FROM brand_dict"""

THRESHOLD_SENSITIVITY_SQL = _with(*BASE, TARGETS) + r"""
, totals AS (
  SELECT brand_id, sum(txn) AS total_txn FROM encoded WHERE split = 'train' GROUP BY brand_id),
ordered AS (
  SELECT total_txn, row_number() OVER (ORDER BY total_txn, brand_id) AS rn,
         count(*) OVER () AS n
  FROM totals),
qs AS (SELECT * FROM (VALUES (0.1, 10), (0.25, 25), (0.5, 50), (0.75, 75), (0.9, 90)) v(q, pct)),
thr AS (SELECT q, total_txn AS t FROM qs JOIN ordered ON rn = (n * pct + 99) // 100),
kept AS (
  SELECT thr.q, totals.brand_id FROM thr JOIN totals ON totals.total_txn > thr.t
  UNION
  SELECT thr.q, targets.brand_id FROM thr CROSS JOIN targets),
act AS (
  SELECT k.q, e.cust_id, count(*) AS n_brands
  FROM encoded e JOIN kept k USING (brand_id) WHERE e.split = 'train'
  GROUP BY k.q, e.cust_id)
SELECT CAST(thr.q AS DOUBLE) AS q, thr.t AS threshold,
       (SELECT count(*) FROM kept k WHERE k.q = thr.q) AS n_kept,
       (SELECT count(*) FROM act a WHERE a.q = thr.q AND a.n_brands > 3) AS n_selected,
       (SELECT COALESCE(sum(n_brands), 0) FROM act a WHERE a.q = thr.q AND a.n_brands > 3)
         AS n_train
FROM thr"""


# ----------------------------------------------------------------- incremental and streaming

INCREMENTAL_FEED_REFRESH_SQL = _with(*BASE[:4]) + r"""
, base_cust AS (
  SELECT party_id, row_number() OVER (ORDER BY party_id) AS cust_id
  FROM (SELECT DISTINCT party_id FROM prim
        WHERE split = 'train' AND extract_ts < TIMESTAMP '2025-10-01 00:00:00')),
new_cust AS (
  SELECT party_id, (SELECT COALESCE(max(cust_id), 0) FROM base_cust)
                   + row_number() OVER (ORDER BY party_id) AS cust_id
  FROM (SELECT DISTINCT party_id FROM prim
        WHERE split = 'train' AND extract_ts >= TIMESTAMP '2025-10-01 00:00:00'
          AND party_id NOT IN (SELECT party_id FROM base_cust))),
base_brand AS (
  SELECT brand_name, row_number() OVER (ORDER BY brand_name) AS brand_id
  FROM (SELECT DISTINCT brand_name FROM prim
        WHERE split = 'train' AND extract_ts < TIMESTAMP '2025-10-01 00:00:00')),
new_brand AS (
  SELECT brand_name, (SELECT COALESCE(max(brand_id), 0) FROM base_brand)
                     + row_number() OVER (ORDER BY brand_name) AS brand_id
  FROM (SELECT DISTINCT brand_name FROM prim
        WHERE split = 'train' AND extract_ts >= TIMESTAMP '2025-10-01 00:00:00'
          AND brand_name NOT IN (SELECT brand_name FROM base_brand))),
cust_all AS (SELECT * FROM base_cust UNION ALL SELECT * FROM new_cust),
brand_all AS (SELECT * FROM base_brand UNION ALL SELECT * FROM new_brand)
SELECT p.split, CAST(c.cust_id AS INTEGER) AS cust_id, CAST(b.brand_id AS INTEGER) AS brand_id,
       p.txn
FROM pairs p JOIN cust_all c USING (party_id) JOIN brand_all b USING (brand_name)"""

STREAM_PAIR_TOTALS_SQL = PAIR_TOTALS_SQL

STREAM_SECONDARY_INGEST_SQL = PARSE_SECONDARY_FEED_SQL

STREAM_BRAND_TOTALS_UPSERT_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS) + r"""
SELECT brand_name, sum(txn) AS total_txn, count(*) AS n_rows, max(extract_ts) AS last_extract_ts
FROM rows_all WHERE split = 'train' GROUP BY brand_name"""

STREAM_LATE_ROW_MONITOR_SQL = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS) + rf"""
SELECT feed, split, CAST(extract_ts AS DATE) AS day, count(*) AS n_late, sum(txn) AS txn_late
FROM rows_all WHERE extract_ts >= {_CLOSE}
GROUP BY feed, split, CAST(extract_ts AS DATE)"""

STREAM_DICTIONARY_GROWTH_SQL = _with(PRIMARY_ROWS) + r"""
SELECT party_id, CAST(row_number() OVER (ORDER BY first_seen, party_id) AS INTEGER) AS cust_id,
       first_seen
FROM (SELECT party_id, min(extract_ts) AS first_seen FROM prim WHERE split = 'train'
      GROUP BY party_id)"""


TARGET_POPULARITY_DRIFT_SQL = _with(*FILTERED) + r"""
, n AS (
  SELECT count(DISTINCT cust_id) FILTER (WHERE split = 'train') AS n_train,
         count(DISTINCT cust_id) FILTER (WHERE split = 'valid') AS n_valid
  FROM filtered),
per AS (
  SELECT brand_id, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'valid') AS n_holdout
  FROM filtered WHERE brand_id IN (SELECT brand_id FROM targets) GROUP BY brand_id)
SELECT t.brand_id, t.brand_name, COALESCE(p.n_train, 0) AS n_train,
       COALESCE(p.n_holdout, 0) AS n_holdout,
       COALESCE(p.n_train, 0) / (SELECT n_train FROM n) AS train_share,
       COALESCE(p.n_holdout, 0) / (SELECT n_valid FROM n) AS holdout_share,
       COALESCE(p.n_holdout, 0) / (SELECT n_valid FROM n)
         - COALESCE(p.n_train, 0) / (SELECT n_train FROM n) AS share_change
FROM targets t LEFT JOIN per p USING (brand_id)"""

HIT_RATE_BY_BRAND_POPULARITY_SQL = _with(*EVALUATED, COHORT) + r"""
, buyers AS (
  SELECT t.brand_id, row_number() OVER (ORDER BY COALESCE(b.n, 0) DESC, t.brand_id) AS pop_rank
  FROM targets t LEFT JOIN (
    SELECT brand_id, count(*) AS n FROM filtered WHERE split = 'train' GROUP BY brand_id) b
  USING (brand_id)),
banded AS (
  SELECT l.*, CASE WHEN pop_rank <= 10 THEN 'top_10' WHEN pop_rank <= 25 THEN 'top_11_25'
                   ELSE 'rest' END AS band
  FROM lab l JOIN buyers USING (brand_id))
SELECT band, k, count(*) AS n_holdout, count(*) FILTER (WHERE is_hit) AS n_hit,
       CAST(count(*) FILTER (WHERE is_hit) AS DOUBLE) / count(*) AS hit_rate
FROM banded GROUP BY band, k"""

CAMPAIGN_AUDIENCE_SQL = _with(*RANKED) + r"""
SELECT brand_name, party_id, pos, score FROM (
  SELECT b.brand_name, c.party_id, s.score,
         CAST(row_number() OVER (PARTITION BY s.brand_id ORDER BY s.score DESC, s.cust_id) - 1
              AS INTEGER) AS pos
  FROM scored s JOIN brand_dict b USING (brand_id) JOIN cust_dict c USING (cust_id)
  WHERE NOT EXISTS (SELECT 1 FROM filtered f WHERE f.split = 'train'
                    AND f.cust_id = s.cust_id AND f.brand_id = s.brand_id))
WHERE pos < 1000"""

TARGET_CO_PURCHASES_SQL = _with(*FILTERED) + r""",
tr AS (SELECT cust_id, brand_id, brand_name FROM filtered JOIN brand_dict USING (brand_id)
       WHERE split = 'train'),
buyers AS (SELECT brand_id, count(*) AS n FROM tr GROUP BY brand_id)
SELECT a.brand_name AS target_name, b.brand_name, any_value(x.n) AS n_target,
       any_value(y.n) AS n_brand, count(*) AS n_both,
       count(*) * CAST((SELECT count(DISTINCT cust_id) FROM tr) AS DOUBLE)
         / (any_value(x.n) * any_value(y.n)) AS lift
FROM tr a JOIN tr b ON a.cust_id = b.cust_id AND a.brand_id <> b.brand_id
JOIN buyers x ON x.brand_id = a.brand_id JOIN buyers y ON y.brand_id = b.brand_id
WHERE a.brand_id IN (SELECT brand_id FROM targets)
GROUP BY a.brand_name, b.brand_name"""

MONTHLY_CUSTOMER_FLOW_SQL = _with(*BASE, TARGETS) + r""",
dated AS (
  SELECT party_id, brand_name, txn,
         CAST(try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{6})', 1), '%Y%m') AS DATE) AS month
  FROM rows_all),
active AS (
  SELECT party_id, brand_name, month FROM dated
  WHERE month IS NOT NULL AND brand_name IN (SELECT brand_name FROM targets)
  GROUP BY ALL HAVING sum(txn) > 0),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
told AS (
  SELECT t.brand_name, m.month, p.party_id, bool_or(a.month = m.month) AS now,
         bool_or(a.month = m.month - INTERVAL 1 MONTH) AS last, bool_or(a.month < m.month) AS ever
  FROM targets t CROSS JOIN months m
  LEFT JOIN (SELECT DISTINCT party_id, brand_name FROM active) p USING (brand_name)
  LEFT JOIN active a ON a.party_id = p.party_id AND a.brand_name = t.brand_name
  GROUP BY ALL)
SELECT brand_name, month, count(*) FILTER (WHERE now) AS n_active,
       count(*) FILTER (WHERE now AND NOT ever) AS n_new, count(*) FILTER (WHERE now AND last) AS n_kept,
       count(*) FILTER (WHERE now AND ever AND NOT last) AS n_back,
       count(*) FILTER (WHERE last AND NOT now) AS n_lost
FROM told GROUP BY brand_name, month"""

NEW_BRAND_HIT_RATE_BY_ACTIVITY_SQL = _with(*EVALUATED, COHORT) + r""",
per_customer AS (
  SELECT cust_id, count(*) FILTER (WHERE NOT is_repeat) AS n_new,
         count(*) FILTER (WHERE NOT is_repeat AND is_hit) AS n_hit
  FROM lab WHERE k = 10 GROUP BY cust_id),
banded AS (
  SELECT p.*, CASE WHEN n_brands >= 20 THEN '20+' WHEN n_brands >= 10 THEN '10-19'
                   WHEN n_brands >= 6 THEN '6-9' ELSE '4-5' END AS band
  FROM per_customer p JOIN flags USING (cust_id))
SELECT b.band, count(cust_id) AS n_customers, count(*) FILTER (WHERE n_new > 0) AS n_with_new,
       coalesce(sum(n_new), 0) AS n_new, coalesce(sum(n_hit), 0) AS n_hit,
       avg(n_hit / n_new) FILTER (WHERE n_new > 0) AS new_rate
FROM (SELECT unnest(['4-5', '6-9', '10-19', '20+']) AS band) b LEFT JOIN banded USING (band)
GROUP BY b.band"""

# The run over canonical names is the ordinary run with every name replaced first.
_NORMAL = r"lower(regexp_replace(regexp_replace({}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"
CANONICAL = rf"""spellings AS (
  SELECT brand_name, {_NORMAL.format("brand_name")} AS norm_name, count(*) AS n
  FROM raw_rows_all GROUP BY brand_name),
canonical AS (
  SELECT norm_name, first(brand_name ORDER BY n DESC, brand_name) AS name
  FROM spellings GROUP BY norm_name)"""


def _matrix_sizes(suffix: str, merged: bool) -> str:
    pieces = [*FILTERED]
    if merged:
        rename = (f"coalesce((SELECT name FROM canonical c WHERE c.norm_name = "
                  f"{_NORMAL.format('t.brand_name')}), t.brand_name)")
        raw = _with(PRIMARY_ROWS, SECONDARY_LINES, ALL_ROWS.replace("rows_all", "raw_rows_all"), CANONICAL)
        pieces[0] = f"""prim AS (
  {raw} SELECT t.* REPLACE ({rename} AS brand_name) FROM prim t)"""
        pieces[1] = f"""sec AS (
  {raw} SELECT t.* REPLACE ({rename} AS brand_name) FROM sec t)"""
        pieces[FILTERED.index(TARGETS)] = TARGETS.replace(
            "SELECT brand_name FROM target_brands WHERE brand_name IS NOT NULL",
            f"{raw} SELECT {rename} FROM target_brands t WHERE t.brand_name IS NOT NULL")
    return _with(*pieces) + f"""
SELECT g.stage, s.split, count(cust_id) AS n_rows_{suffix},
       count(DISTINCT cust_id) AS n_customers_{suffix}, count(DISTINCT brand_id) AS n_brands_{suffix},
       coalesce(sum(txn), 0) AS total_txn_{suffix}
FROM (SELECT unnest(['encoded', 'brand_filtered', 'filtered']) AS stage) g
CROSS JOIN (SELECT unnest(['train', 'valid']) AS split) s
LEFT JOIN (SELECT 'encoded' AS stage, * FROM encoded
           UNION ALL SELECT 'brand_filtered', * FROM bf
           UNION ALL SELECT 'filtered', * FROM filtered) m
  ON m.stage = g.stage AND m.split = s.split
GROUP BY g.stage, s.split"""


BRAND_VARIANT_MERGE_SQL = f"""
SELECT stage, split, n_rows_before, n_rows_after, n_customers_before, n_customers_after,
       n_brands_before, n_brands_after, total_txn_before, total_txn_after
FROM ({_matrix_sizes("before", False)}) JOIN ({_matrix_sizes("after", True)}) USING (stage, split)"""

EXPECTED_SQL: dict[str, str] = {
    "read_primary_feed": READ_PRIMARY_FEED_SQL,
    "parse_secondary_feed": PARSE_SECONDARY_FEED_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "pair_totals": PAIR_TOTALS_SQL,
    "customer_dictionary": CUSTOMER_DICTIONARY_SQL,
    "brand_dictionary": BRAND_DICTIONARY_SQL,
    "prepare_interactions": PREPARE_INTERACTIONS_SQL,
    "unencodable_pairs": UNENCODABLE_PAIRS_SQL,
    "resolve_targets": RESOLVE_TARGETS_SQL,
    "brand_totals": BRAND_TOTALS_SQL,
    "frequent_brands": FREQUENT_BRANDS_SQL,
    "kept_brands": KEPT_BRANDS_SQL,
    "brand_filter_stage": BRAND_FILTER_STAGE_SQL,
    "brand_filter_summary": BRAND_FILTER_SUMMARY_SQL,
    "customer_activity": CUSTOMER_ACTIVITY_SQL,
    "customer_activity_by_txn": CUSTOMER_ACTIVITY_BY_TXN_SQL,
    "split_customers": SPLIT_CUSTOMERS_SQL,
    "customer_filter_stage": CUSTOMER_FILTER_STAGE_SQL,
    "customer_filter_summary": CUSTOMER_FILTER_SUMMARY_SQL,
    "report_customer_lists": REPORT_CUSTOMER_LISTS_SQL,
    "customer_breadth_histogram": CUSTOMER_BREADTH_HISTOGRAM_SQL,
    "stage_matrix_stats": STAGE_MATRIX_STATS_SQL,
    "interactions_text_roundtrip": INTERACTIONS_TEXT_ROUNDTRIP_SQL,
    "log_ratings": LOG_RATINGS_SQL,
    "target_factors": TARGET_FACTORS_SQL,
    "rank_target_brands": RANK_TARGET_BRANDS_SQL,
    "top_k_targets": TOP_K_TARGETS_SQL,
    "target_audience_sizes": TARGET_AUDIENCE_SIZES_SQL,
    "recommend_targets_from_feeds": RECOMMEND_TARGETS_FROM_FEEDS_SQL,
    "ranking_text_roundtrip": RANKING_TEXT_ROUNDTRIP_SQL,
    "holdout_target_rows": HOLDOUT_TARGET_ROWS_SQL,
    "holdout_positions": HOLDOUT_POSITIONS_SQL,
    "customer_percentile_rank": CUSTOMER_PERCENTILE_RANK_SQL,
    "baseline_positions": BASELINE_POSITIONS_SQL,
    "customer_baseline_rank": CUSTOMER_BASELINE_RANK_SQL,
    "percentile_rank_report": PERCENTILE_RANK_REPORT_SQL,
    "history_lists": HISTORY_LISTS_SQL,
    "descending_baseline_rank": DESCENDING_BASELINE_RANK_SQL,
    "target_only_baseline_rank": TARGET_ONLY_BASELINE_RANK_SQL,
    "popularity_baseline_rank": POPULARITY_BASELINE_RANK_SQL,
    "percentile_rank_by_activity": PERCENTILE_RANK_BY_ACTIVITY_SQL,
    "unranked_holdout_targets": UNRANKED_HOLDOUT_TARGETS_SQL,
    "evaluation_cohort": EVALUATION_COHORT_SQL,
    "label_holdout": LABEL_HOLDOUT_SQL,
    "customer_hit_rates": CUSTOMER_HIT_RATES_SQL,
    "hit_rate_report": HIT_RATE_REPORT_SQL,
    "hit_rate_curve_unguarded": HIT_RATE_CURVE_UNGUARDED_SQL,
    "hit_rate_curve_without_history": HIT_RATE_CURVE_WITHOUT_HISTORY_SQL,
    "resume_staged_run": RESUME_STAGED_RUN_SQL,
    "per_brand_hit_rate": PER_BRAND_HIT_RATE_SQL,
    "evaluation_coverage": EVALUATION_COVERAGE_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "train_snapshot_as_of": TRAIN_SNAPSHOT_AS_OF_SQL,
    "brand_name_variants": BRAND_NAME_VARIANTS_SQL,
    "secondary_only_entities": SECONDARY_ONLY_ENTITIES_SQL,
    "feed_reconciliation": FEED_RECONCILIATION_SQL,
    "split_overlap": SPLIT_OVERLAP_SQL,
    "brand_mcc_mix": BRAND_MCC_MIX_SQL,
    "top_brands_by_customers": TOP_BRANDS_BY_CUSTOMERS_SQL,
    "export_dictionary_text": EXPORT_DICTIONARY_TEXT_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "incremental_feed_refresh": INCREMENTAL_FEED_REFRESH_SQL,
    "stream_pair_totals": STREAM_PAIR_TOTALS_SQL,
    "stream_secondary_ingest": STREAM_SECONDARY_INGEST_SQL,
    "stream_brand_totals_upsert": STREAM_BRAND_TOTALS_UPSERT_SQL,
    "stream_late_row_monitor": STREAM_LATE_ROW_MONITOR_SQL,
    "stream_dictionary_growth": STREAM_DICTIONARY_GROWTH_SQL,
    "target_popularity_drift": TARGET_POPULARITY_DRIFT_SQL,
    "hit_rate_by_brand_popularity": HIT_RATE_BY_BRAND_POPULARITY_SQL,
    "campaign_audience": CAMPAIGN_AUDIENCE_SQL,
    "target_co_purchases": TARGET_CO_PURCHASES_SQL,
    "monthly_customer_flow": MONTHLY_CUSTOMER_FLOW_SQL,
    "new_brand_hit_rate_by_activity": NEW_BRAND_HIT_RATE_BY_ACTIVITY_SQL,
    "brand_variant_merge": BRAND_VARIANT_MERGE_SQL,
}
