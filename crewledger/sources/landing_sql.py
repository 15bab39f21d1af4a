"""DuckDB SQL equivalent of the landed batch summary."""

from crewledger.functions.values_sql import TODAY

LAND_RAW_BATCHES_SQL = f"""
SELECT entity, batch_date, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       coalesce(sum(nested), 0)::BIGINT AS nested_elements, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'employee_feed' AS entity, {TODAY} AS batch_date, seq, id, len(jobs) AS nested FROM employee_feed
    UNION ALL SELECT DISTINCT 'incident_feed', batch_date, seq, id, 0 FROM incident_feed
    UNION ALL SELECT 'payroll_feed', batch_date, seq, liquidacion_id, len(lines_settlement) FROM payroll_feed
)
GROUP BY ALL
"""
