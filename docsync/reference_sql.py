"""Reference SQL for DuckDB, one statement per job, over the same tables registered as
views under their names.  Each is written independently of the Spark code and states
what the job returns; the tests run both and compare.
"""

from __future__ import annotations

KEY = "json_extract_string(content, '$.protocolSection.identificationModule.nctId')"

EXPORT_DOCUMENTS = f"""
    SELECT DISTINCT member_path, byte_size, modified_at, content, {KEY} AS nct_id
    FROM export_members
    WHERE member_path LIKE '%.json' AND content IS NOT NULL
"""

CHANGE_COUNTS = """
SELECT 'CORE UPSERTS' AS type, count(*) FILTER (WHERE list_contains(columns_to_update, 'core_study_record'))::BIGINT AS count FROM pending_upserts
UNION ALL SELECT 'DERIVED UPSERTS', count(*) FILTER (WHERE list_contains(columns_to_update, 'derived_section_norm_json'))::BIGINT FROM pending_upserts
UNION ALL SELECT 'DELETIONS', count(*)::BIGINT FROM pending_deletions
UNION ALL SELECT 'TOTAL UPSERTS', count(*)::BIGINT FROM pending_upserts
"""

CHANGE_PATTERNS = """
WITH p AS (
  SELECT CASE
    WHEN operation_type = 'INSERT' THEN 'BOTH'
    WHEN list_contains(columns_to_update, 'core_study_record') AND list_contains(columns_to_update, 'derived_section_norm_json') THEN 'BOTH'
    WHEN list_contains(columns_to_update, 'core_study_record') THEN 'CORE_ONLY'
    WHEN list_contains(columns_to_update, 'derived_section_norm_json') THEN 'DERIVED_ONLY'
    ELSE 'UNKNOWN' END AS change_pattern
  FROM pending_upserts)
SELECT change_pattern, count(*)::BIGINT AS record_count,
       round(count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM pending_upserts)::DOUBLE, 2) AS percentage
FROM p GROUP BY change_pattern ORDER BY record_count DESC, change_pattern
"""

SHARE_OF_TOTAL = """
SELECT operation_type, count(*)::BIGINT AS record_count,
       round(count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM pending_upserts)::DOUBLE, 2) AS percentage
FROM pending_upserts GROUP BY operation_type
"""

APPLY_PLAN = """
WITH d AS (SELECT count(*)::BIGINT AS n FROM pending_deletions),
     t AS (SELECT 'core_records' AS table_name, 'core_study_record' AS col UNION ALL SELECT 'derived_records', 'derived_section_norm_json')
SELECT t.table_name,
       (SELECT count(*) FROM pending_upserts u WHERE list_contains(u.columns_to_update, t.col))::BIGINT AS upserts,
       d.n AS deletions,
       ((SELECT count(*) FROM pending_upserts u WHERE list_contains(u.columns_to_update, t.col)) > 0 OR d.n > 0) AS apply
FROM t, d
"""

APPLY_SUMMARY = """
WITH t AS (SELECT 'CORE TABLE CHANGES' AS table_name, 'core_study_record' AS col UNION ALL SELECT 'DERIVED TABLE CHANGES', 'derived_section_norm_json')
SELECT t.table_name, u.operation_type, count(*)::BIGINT AS record_count
FROM t JOIN pending_upserts u ON list_contains(u.columns_to_update, t.col)
GROUP BY t.table_name, u.operation_type
UNION ALL
SELECT t.table_name, 'DELETIONS', (SELECT count(*) FROM pending_deletions)::BIGINT FROM t
"""

TABLE_STATS = """
SELECT 'CORE TABLE' AS table_name, count(*)::BIGINT AS total_records FROM core_records
UNION ALL SELECT 'DERIVED TABLE', count(*)::BIGINT FROM derived_records
"""

ROUTE_CHANGES = """
SELECT 'core_study_record' AS component, nct_id, core_study_record AS value, operation_type
FROM pending_upserts WHERE list_contains(columns_to_update, 'core_study_record')
UNION ALL
SELECT 'derived_section_norm_json', nct_id, derived_section_norm_json, operation_type
FROM pending_upserts WHERE list_contains(columns_to_update, 'derived_section_norm_json')
"""

MERGE_SOURCE = """
WITH c AS (SELECT 'core_study_record' AS component UNION ALL SELECT 'derived_section_norm_json')
SELECT c.component, u.nct_id,
       CASE WHEN c.component = 'core_study_record' THEN u.core_study_record ELSE u.derived_section_norm_json END AS value,
       'UPSERT' AS operation
FROM c JOIN pending_upserts u ON list_contains(u.columns_to_update, c.component)
UNION ALL
SELECT c.component, d.nct_id, NULL, 'DELETE' FROM c, pending_deletions d
"""

MERGE_CORE = """
SELECT nct_id, core_study_record FROM core_records
WHERE nct_id NOT IN (SELECT nct_id FROM pending_deletions)
  AND nct_id NOT IN (SELECT nct_id FROM pending_upserts WHERE list_contains(columns_to_update, 'core_study_record'))
UNION ALL
SELECT nct_id, core_study_record FROM pending_upserts WHERE list_contains(columns_to_update, 'core_study_record')
"""

MERGE_DERIVED = """
SELECT nct_id, derived_section_norm_json FROM derived_records
WHERE nct_id NOT IN (SELECT nct_id FROM pending_deletions)
  AND nct_id NOT IN (SELECT nct_id FROM pending_upserts WHERE list_contains(columns_to_update, 'derived_section_norm_json'))
UNION ALL
SELECT nct_id, derived_section_norm_json FROM pending_upserts WHERE list_contains(columns_to_update, 'derived_section_norm_json')
"""

PARTIAL_STATE_KEYS = """
WITH c AS (SELECT DISTINCT nct_id FROM core_records WHERE nct_id IS NOT NULL),
     d AS (SELECT DISTINCT nct_id FROM derived_records WHERE nct_id IS NOT NULL)
SELECT nct_id, 'core_records' AS held_by FROM c WHERE nct_id NOT IN (SELECT nct_id FROM d)
UNION ALL
SELECT nct_id, 'derived_records' FROM d WHERE nct_id NOT IN (SELECT nct_id FROM c)
"""

COMPONENT_SCAN = """
SELECT 'core_records' AS table_name, nct_id, md5(core_study_record) AS hash FROM core_records
UNION ALL SELECT 'derived_records', nct_id, md5(derived_section_norm_json) FROM derived_records
"""

EXTRACT_KEY = f"""
SELECT member_path AS source_file, nct_id, content AS study_record FROM ({EXPORT_DOCUMENTS})
"""

BUCKET_PREFIX = f"""
SELECT nct_id, CASE WHEN regexp_matches(nct_id, '^NCT[0-9]{{4}}') THEN substr(nct_id, 1, 7) ELSE 'other' END AS bucket
FROM ({EXPORT_DOCUMENTS})
"""

BUCKET_LIST = f"""
SELECT DISTINCT bucket FROM ({BUCKET_PREFIX}) ORDER BY bucket
"""

BUCKET_SIZES = f"""
SELECT CASE WHEN regexp_matches(nct_id, '^NCT[0-9]{{4}}') THEN substr(nct_id, 1, 7) ELSE 'other' END AS bucket,
       count(*)::BIGINT AS documents, sum(strlen(content))::BIGINT AS bytes
FROM ({EXPORT_DOCUMENTS}) GROUP BY 1
"""

KEY_FILE_MISMATCH = f"""
SELECT DISTINCT member_path, nct_id FROM ({EXPORT_DOCUMENTS})
WHERE nct_id IS NULL OR nct_id <> regexp_replace(regexp_extract(member_path, '([^/]*)$', 1), '\\.json$', '')
"""

VERSION_CHECK = """
WITH s AS (
  SELECT json_extract_string(content, '$.derivedSection.miscInfoModule.versionHolder') AS v
  FROM export_members WHERE member_path LIKE '%.json' AND content IS NOT NULL),
a AS (SELECT count(DISTINCT v)::BIGINT AS n, min(v) AS m FROM s)
SELECT n AS distinct_versions, m AS version_holder, n = 1 AS ok,
       CASE WHEN n = 0 THEN 'not ok 1 - No versionHolder found in dataset'
            WHEN n = 1 THEN 'ok 1 - Single versionHolder found: ' || m
            ELSE 'not ok 1 - Multiple versionHolders found (' || n || ' distinct values)' END AS message
FROM a
"""

DETECT_DELETIONS = f"""
WITH e AS (SELECT DISTINCT nct_id FROM ({EXPORT_DOCUMENTS}) WHERE nct_id IS NOT NULL),
     c AS (SELECT DISTINCT nct_id FROM core_records WHERE nct_id IS NOT NULL),
     d AS (SELECT DISTINCT nct_id FROM derived_records WHERE nct_id IS NOT NULL),
     s AS (SELECT nct_id FROM c UNION SELECT nct_id FROM d)
SELECT s.nct_id, 'DELETE' AS operation_type,
       list_filter([CASE WHEN s.nct_id IN (SELECT nct_id FROM c) THEN 'core_study_record' END,
                    CASE WHEN s.nct_id IN (SELECT nct_id FROM d) THEN 'derived_section_norm_json' END], lambda x: x IS NOT NULL) AS columns_to_update
FROM s WHERE s.nct_id NOT IN (SELECT nct_id FROM e)
"""

DELETION_SHARE = f"""
WITH e AS (SELECT DISTINCT nct_id FROM ({EXPORT_DOCUMENTS}) WHERE nct_id IS NOT NULL),
     s AS (SELECT nct_id FROM core_records WHERE nct_id IS NOT NULL UNION SELECT nct_id FROM derived_records WHERE nct_id IS NOT NULL)
SELECT (SELECT count(*) FROM s)::BIGINT AS stored_keys, (SELECT count(*) FROM e)::BIGINT AS export_keys,
       (SELECT count(*) FROM s WHERE nct_id NOT IN (SELECT nct_id FROM e))::BIGINT AS deletions,
       CASE WHEN (SELECT count(*) FROM s) > 0 THEN
         (SELECT count(*) FROM s WHERE nct_id NOT IN (SELECT nct_id FROM e))::DOUBLE / (SELECT count(*) FROM s)::DOUBLE END AS share
"""

KEY_CHECK = f"""
WITH docs AS ({EXPORT_DOCUMENTS})
SELECT NULL::VARCHAR AS nct_id, 'MISSING' AS problem, count(*)::BIGINT AS documents FROM docs WHERE nct_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT nct_id, 'REPEATED', count(DISTINCT content)::BIGINT FROM docs WHERE nct_id IS NOT NULL GROUP BY nct_id HAVING count(DISTINCT content) > 1
"""

# Job name -> statement.
ORACLES = {
    "change_counts": CHANGE_COUNTS,
    "change_patterns": CHANGE_PATTERNS,
    "share_of_total": SHARE_OF_TOTAL,
    "apply_plan": APPLY_PLAN,
    "apply_summary": APPLY_SUMMARY,
    "table_stats": TABLE_STATS,
    "route_changes": ROUTE_CHANGES,
    "merge_source": MERGE_SOURCE,
    "merge_core": MERGE_CORE,
    "merge_derived": MERGE_DERIVED,
    "partial_state_keys": PARTIAL_STATE_KEYS,
    "component_scan": COMPONENT_SCAN,
    "extract_key": EXTRACT_KEY,
    "bucket_prefix": BUCKET_PREFIX,
    "bucket_list": BUCKET_LIST,
    "bucket_sizes": BUCKET_SIZES,
    "key_file_mismatch": KEY_FILE_MISMATCH,
    "version_check": VERSION_CHECK,
    "detect_deletions": DETECT_DELETIONS,
    "deletion_share": DELETION_SHARE,
    "key_check": KEY_CHECK,
}
