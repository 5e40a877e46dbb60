"""DuckDB SQL implementations of the business reports, written for readability rather than scale."""

from creditweir.events.duckdb_sql import (
    APPROVAL_AGGS,
    AVG_AGGS,
    DURATION_MS,
    VERSIONS_WITH_ID,
    MONTH,
    LATEST_RAW_VERSIONS,
    LATEST_STAGING_VERSIONS,
    ONLINE_COLUMNS,
    OPEN_AND_DECISION_TIMES,
    COUNT_AGGS,
    extract_json_value,
    elapsed_ms,
    select_latest_per_key,
    percentile,
)

_SCORE_BAND = """CASE WHEN bvs_score = 1000 THEN 900
    WHEN bvs_score BETWEEN 0 AND 999 THEN bvs_score // 100 * 100 END"""
_DATED_VERSIONS = select_latest_per_key(
    f"(FROM {VERSIONS_WITH_ID} WHERE update_timestamp IS NOT NULL)",
    "published_at",
    key="evaluation_id, update_timestamp",
)
_VERSION_WINDOW = (
    "WINDOW versions AS (PARTITION BY evaluation_id ORDER BY update_timestamp)"
)

KPI_ROLLUP = f"""
    SELECT 4 - bit_count(grouping(reference_month, issuer_id, store_state, store_city))::BIGINT
            AS drill_level,
        reference_month, issuer_id, store_state, store_city, {COUNT_AGGS},
        total_approved / total_evaluations AS approval_rate, {AVG_AGGS}
    FROM (SELECT *, {MONTH} AS reference_month FROM staged_evaluations)
    GROUP BY ROLLUP (reference_month, issuer_id, store_state, store_city) HAVING count(*) > 0"""

ISSUER_APPROVAL_TREND = """
    WITH used AS (
        SELECT issuer_id, update_timestamp::DATE AS day,
            status IS NOT DISTINCT FROM 'APPROVED' AS yes
        FROM staged_evaluations WHERE issuer_id IS NOT NULL AND update_timestamp IS NOT NULL),
    calendar AS (
        SELECT issuer_id,
            unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS reference_date
        FROM used GROUP BY issuer_id)
    SELECT issuer_id, reference_date, count(*) FILTER (age = 0) AS total_evaluations,
        count(*) FILTER (age = 0 AND yes) AS total_approved,
        count(*) FILTER (age BETWEEN 0 AND 6) AS evaluations_7d,
        avg(yes::INT) FILTER (age BETWEEN 0 AND 6) AS approval_rate_7d,
        avg(yes::INT) FILTER (age BETWEEN 7 AND 13) AS previous_rate_7d
    FROM (SELECT *, reference_date - day AS age FROM calendar JOIN used USING (issuer_id))
    GROUP BY ALL"""

TOP_RETAILERS_BY_STATE = f"""
    SELECT reference_month, store_state,
        row_number() OVER (market ORDER BY total_approved DESC, retailer_id) AS rank_no,
        retailer_id, total_evaluations, total_approved, stores,
        total_approved / sum(total_approved) OVER market AS approved_share
    FROM (
        SELECT {MONTH} AS reference_month, store_state, retailer_id, {APPROVAL_AGGS},
            count(DISTINCT store_id) AS stores
        FROM staged_evaluations GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL AND total_approved > 0
    WINDOW market AS (PARTITION BY reference_month, store_state) QUALIFY rank_no <= 5"""

DENIAL_REASONS = f"""
    SELECT reference_month, issuer_id, bvs_reason, count(*) AS denials,
        count(DISTINCT document) FILTER (document != '') AS borrowers,
        count(*) / sum(count(*)) OVER (PARTITION BY reference_month, issuer_id) AS denial_share,
        first(decision_text ORDER BY uses DESC, decision_text) AS usual_text
    FROM (
        SELECT *, {MONTH} AS reference_month, count(decision_text)
            OVER (PARTITION BY {MONTH}, issuer_id, bvs_reason, decision_text) AS uses
        FROM staged_evaluations WHERE status = 'DENIED')
    GROUP BY reference_month, issuer_id, bvs_reason"""

DURATION_PERCENTILES = f"""
    SELECT {MONTH} AS reference_month, issuer_id, count(*) AS total_evaluations,
        count(took) AS timed_evaluations, {percentile('took', 50)} AS p50_ms,
        {percentile('took', 95)} AS p95_ms, {percentile('took', 99)} AS p99_ms, max(took) AS max_ms
    FROM (SELECT *, {DURATION_MS} AS took FROM staged_evaluations) GROUP BY ALL"""

RETAILER_CATEGORY_KPIS = f"""
    WITH listed AS (
        SELECT *, list_distinct(list_transform(
            json_extract(doc, '$.payload.evaluation_request.retailer.categories[*]'),
            lambda category: {extract_json_value('category', 'id')})) AS ids
        FROM {LATEST_RAW_VERSIONS})
    SELECT category_id, count(*) AS total_evaluations,
        count(*) FILTER (category_id = retailer_category_id) AS as_first_category,
        count(*) FILTER (status = 'APPROVED') AS total_approved,
        total_approved / total_evaluations AS approval_rate, avg(bvs_score) AS avg_bvs_score
    FROM (SELECT *, unnest(if(len(ids) > 0, ids, [NULL])) AS category_id FROM listed)
    GROUP BY category_id"""

EVALUATION_VERSION_HISTORY = f"""
    SELECT evaluation_id, row_number() OVER versions AS version_no, update_timestamp AS valid_from,
        lead(update_timestamp) OVER versions AS valid_to, valid_to IS NULL AS is_current,
        issuer_id, status, bvs_score, conventional_score, decision_approved
    FROM {_DATED_VERSIONS} {_VERSION_WINDOW}"""

STATUS_TRANSITIONS = f"""
    SELECT issuer_id, from_status, status AS to_status, count(*) AS transitions,
        count(DISTINCT evaluation_id) AS evaluations,
        avg({elapsed_ms('since', 'update_timestamp')}) AS avg_wait_ms
    FROM (
        SELECT *, lag(status) OVER versions AS from_status,
            lag(update_timestamp) OVER versions AS since
        FROM {_DATED_VERSIONS} {_VERSION_WINDOW})
    WHERE since IS NOT NULL AND from_status IS DISTINCT FROM status GROUP BY ALL"""

TIME_TO_DECISION = f"""
    SELECT opened_at::DATE AS opened_date, count(*) AS opened, count(wait) AS decided,
        {percentile('wait', 50)} AS p50_wait_ms, {percentile('wait', 95)} AS p95_wait_ms,
        max(wait) AS max_wait_ms
    FROM (SELECT *, {elapsed_ms('opened_at', 'decided_at')} AS wait FROM {OPEN_AND_DECISION_TIMES})
    GROUP BY ALL"""

DAILY_STATUS_SNAPSHOTS = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(published_at)::DATE, max(published_at)::DATE,
            INTERVAL 1 DAY))::DATE AS snapshot_date
        FROM raw_events),
    known AS (FROM calendar JOIN {VERSIONS_WITH_ID} ON published_at::DATE <= snapshot_date)
    SELECT snapshot_date, issuer_id, status, count(*) AS evaluations
    FROM {select_latest_per_key('known', 'published_at', key='snapshot_date, evaluation_id')} GROUP BY ALL"""

BORROWER_LATEST_FEATURES = f"""
    WITH used AS (FROM staged_evaluations WHERE issuer_id IS NOT NULL AND document != '')
    SELECT {ONLINE_COLUMNS}
    FROM {select_latest_per_key('used', 'evaluation_id DESC NULLS LAST, ingested_at', 'issuer_id, document')}"""

BORROWER_COHORTS = """
    WITH used AS (
        SELECT *, date_trunc('month', min(creation_timestamp) OVER (PARTITION BY document))::DATE
            AS cohort_month
        FROM staged_evaluations WHERE creation_timestamp IS NOT NULL AND document != '')
    SELECT cohort_month, date_diff('month', cohort_month, creation_timestamp::DATE) AS months_since,
        cohort_size, count(DISTINCT document) AS active_borrowers,
        count(DISTINCT document) FILTER (status = 'APPROVED') AS approved_borrowers,
        active_borrowers / cohort_size AS return_rate
    FROM (
        SELECT *, count(DISTINCT document) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM used)
    GROUP BY cohort_month, months_since, cohort_size"""

BORROWER_HISTORY_FEATURES = f"""
    WITH used AS (FROM {LATEST_STAGING_VERSIONS} WHERE creation_timestamp IS NOT NULL AND document != '')
    SELECT e.evaluation_id, e.document, e.creation_timestamp, count(h.document) AS prior_total,
        count(*) FILTER (h.creation_timestamp + INTERVAL 24 HOURS >= e.creation_timestamp)
            AS prior_1d,
        count(*) FILTER (h.creation_timestamp + INTERVAL 720 HOURS >= e.creation_timestamp)
            AS prior_30d,
        count(DISTINCT h.issuer_id)
            FILTER (h.creation_timestamp + INTERVAL 720 HOURS >= e.creation_timestamp)
            AS issuers_30d,
        count(*) FILTER (h.status = 'DENIED' AND h.update_timestamp < e.creation_timestamp)
            AS known_denials,
        min({elapsed_ms('h.creation_timestamp', 'e.creation_timestamp')}) AS since_previous_ms
    FROM used e
    LEFT JOIN used h ON h.document = e.document AND h.creation_timestamp < e.creation_timestamp
    GROUP BY ALL"""

REAPPLICATION_AFTER_DENIAL = f"""
    WITH used AS (FROM {LATEST_STAGING_VERSIONS} WHERE document != '')
    SELECT d.evaluation_id, d.issuer_id, d.update_timestamp AS denied_at,
        n.evaluation_id AS next_evaluation_id, n.issuer_id AS next_issuer_id,
        n.status AS next_status, {elapsed_ms('d.update_timestamp', 'n.creation_timestamp')} AS wait_ms
    FROM used d
    LEFT JOIN used n ON n.document = d.document AND n.evaluation_id != d.evaluation_id
        AND n.creation_timestamp > d.update_timestamp
        AND n.creation_timestamp <= d.update_timestamp + INTERVAL 720 HOURS
    WHERE d.status = 'DENIED' AND d.update_timestamp IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY d.evaluation_id ORDER BY n.creation_timestamp, n.evaluation_id) = 1"""

BORROWER_IDENTITY_CLUSTERS = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT document, nullif(borrower_id, '') AS account
        FROM staged_evaluations WHERE document NOT IN ('', '00000000000')),
    reachable AS (
        SELECT document, document AS other FROM holdings
        UNION
        SELECT r.document, b.document
        FROM reachable r JOIN holdings a ON a.document = r.other JOIN holdings b USING (account)),
    members AS (SELECT document, min(other) AS cluster_id FROM reachable GROUP BY ALL)
    SELECT DISTINCT document, cluster_id,
        count(DISTINCT document) OVER (PARTITION BY cluster_id) AS cluster_documents,
        count(DISTINCT account) OVER (PARTITION BY cluster_id) AS cluster_accounts
    FROM members JOIN holdings USING (document)"""

DENIAL_RISK_PROPAGATION = """
    WITH RECURSIVE ends AS (
        SELECT unnest(['s' || store_id, 'd' || document]) AS node,
            unnest(['d' || document, 's' || store_id]) AS neighbour, status
        FROM staged_evaluations
        WHERE status IN ('APPROVED', 'DENIED') AND store_id IS NOT NULL
            AND document NOT IN ('', '00000000000')),
    edges AS (
        SELECT DISTINCT node, neighbour,
            avg((status = 'DENIED')::INT) OVER (PARTITION BY node) AS denial_rate
        FROM ends),
    risks AS (
        SELECT DISTINCT 0 AS step, node, 0::BIGINT AS borrowers, denial_rate, denial_rate AS risk
        FROM edges
        UNION ALL
        SELECT step + 1, e.node, count(*), e.denial_rate, (e.denial_rate + avg(risk)) / 2
        FROM edges e JOIN risks r ON r.node = e.neighbour
        WHERE step < 45 GROUP BY step, e.node, e.denial_rate)
    SELECT node[2:] AS store_id, borrowers, denial_rate, risk
    FROM risks WHERE step = 45 AND node[1] = 's'"""

SCORE_BAND_APPROVAL = f"""
    WITH bands AS (
        SELECT issuer_id, {_SCORE_BAND} AS score_band, {APPROVAL_AGGS} FROM staged_evaluations GROUP BY ALL)
    SELECT b.*, b.total_approved / b.total_evaluations AS approval_rate,
        sum(o.total_evaluations) FILTER (o.score_band >= b.score_band) / sum(o.total_evaluations)
            AS share_at_or_above,
        sum(o.total_approved) FILTER (o.score_band >= b.score_band)
            / sum(o.total_evaluations) FILTER (o.score_band >= b.score_band)
            AS approval_rate_at_or_above
    FROM bands b
    LEFT JOIN bands o ON o.issuer_id IS NOT DISTINCT FROM b.issuer_id AND o.score_band IS NOT NULL
    GROUP BY ALL"""

STORE_APPROVAL_OUTLIERS = f"""
    SELECT store_id, count(*) AS decided, count(*) FILTER (status = 'APPROVED') AS approved,
        sum(p) AS expected_approved,
        round((approved - expected_approved) / nullif(sqrt(sum(p * (1 - p))), 0), 6) AS z_score,
        coalesce(z_score NOT BETWEEN -3 AND 3, false) AS is_outlier
    FROM (
        SELECT *, avg((status = 'APPROVED')::INT) OVER (PARTITION BY issuer_id, {_SCORE_BAND}) AS p
        FROM staged_evaluations
        WHERE status IN ('APPROVED', 'DENIED') AND store_id IS NOT NULL
            AND bvs_score BETWEEN 0 AND 1000)
    GROUP BY store_id"""

LABEL_STATUS_AGREEMENT = f"""
    SELECT {MONTH} AS reference_month, issuer_id,
        count(*) FILTER (status = 'APPROVED' AND decision_approved = 'S') AS both_yes,
        count(*) FILTER (status = 'DENIED' AND decision_approved = 'N') AS both_no,
        count(*) FILTER (status = 'APPROVED' AND decision_approved = 'N') AS approved_against_label,
        count(*) FILTER (status = 'DENIED' AND decision_approved = 'S') AS denied_against_label,
        count(*) - both_yes - both_no - approved_against_label - denied_against_label
            AS not_comparable,
        (both_yes + both_no) / nullif(count(*) - not_comparable, 0) AS agreement_rate
    FROM staged_evaluations GROUP BY reference_month, issuer_id"""

SCORE_DRIFT = f"""
    WITH scores AS (
        SELECT issuer_id, {MONTH} AS reference_month,
            unnest(['bvs_score', 'conventional_score']) AS score_name,
            unnest([bvs_score / 100, conventional_score * 10]) AS scaled
        FROM staged_evaluations WHERE issuer_id IS NOT NULL AND update_timestamp IS NOT NULL),
    shares AS (
        SELECT issuer_id, reference_month, score_name, bin, count(*) AS row_count,
            (count(*) FILTER (bin = CASE WHEN scaled IS NULL OR isnan(scaled) THEN 10
                ELSE least(greatest(floor(scaled), 0), 9) END) + 0.5) / (count(*) + 5.5) AS share
        FROM (SELECT *, unnest(range(11)) AS bin FROM scores)
        GROUP BY issuer_id, reference_month, score_name, bin)
    SELECT issuer_id, a.reference_month, score_name, a.row_count, b.row_count AS previous_row_count,
        sum((a.share - b.share) * ln(a.share / b.share)) AS psi
    FROM shares a JOIN shares b USING (issuer_id, score_name, bin)
    WHERE b.reference_month + INTERVAL 1 MONTH = a.reference_month GROUP BY ALL"""

SCORE_DISCRIMINATION = """
    WITH scores AS (
        SELECT issuer_id, decision_approved = 'S' AS yes,
            unnest(['bvs_score', 'conventional_score']) AS score_name,
            unnest([bvs_score, conventional_score]) AS score
        FROM staged_evaluations WHERE decision_approved IN ('S', 'N')),
    ranked AS (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
            count(*) FILTER (yes) OVER upward / nullif(count(*) FILTER (yes) OVER whole, 0)
                - count(*) FILTER (NOT yes) OVER upward
                / nullif(count(*) FILTER (NOT yes) OVER whole, 0) AS gap
        FROM scores WHERE NOT isnan(score)
        WINDOW whole AS (PARTITION BY issuer_id, score_name),
            upward AS (PARTITION BY issuer_id, score_name ORDER BY score))
    SELECT issuer_id, score_name, count(*) FILTER (yes) AS positives,
        count(*) FILTER (NOT yes) AS negatives,
        (sum(mid_rank) FILTER (yes) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc,
        max(abs(gap)) AS ks
    FROM ranked GROUP BY issuer_id, score_name"""

# Exact counts that the two sketch-based reports approximate.
EXACT_DISTINCT_BORROWERS = """
    WITH used AS (
        SELECT issuer_id, update_timestamp::DATE AS day, document
        FROM staged_evaluations WHERE document != '')
    SELECT issuer_id, reference_date, count(*) FILTER (day = reference_date) AS total_evaluations,
        count(DISTINCT document) FILTER (day = reference_date) AS borrowers_1d,
        count(DISTINCT document) AS borrowers_30d
    FROM (SELECT DISTINCT issuer_id, day AS reference_date FROM used) JOIN used USING (issuer_id)
    WHERE reference_date - day BETWEEN 0 AND 29 GROUP BY issuer_id, reference_date"""

EXACT_ISSUER_OVERLAP = """
    WITH issuers AS (
        SELECT issuer_id, list(DISTINCT document) AS documents
        FROM staged_evaluations WHERE document != '' GROUP BY ALL)
    SELECT a.issuer_id AS issuer_a, b.issuer_id AS issuer_b,
        list_unique(a.documents || b.documents)::BIGINT AS either_borrowers,
        len(a.documents) + len(b.documents) - either_borrowers AS shared_borrowers
    FROM issuers a JOIN issuers b ON a.issuer_id < b.issuer_id"""
