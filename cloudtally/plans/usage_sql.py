"""DuckDB reference SQL of resource run periods: a run starts where no row of the resource covers the moment before."""

RESOURCE_RUN_PERIODS = """
WITH periods AS (
  SELECT DISTINCT modelid, lineitem_resourceid, lineitem_usagestartdate AS s, lineitem_usageenddate AS e FROM cur_line_items
  WHERE (contains(lineitem_usagetype, 'BoxUsage:') OR contains(lineitem_usagetype, 'SpotUsage:') OR contains(lineitem_usagetype, 'HeavyUsage:'))
    AND lineitem_resourceid <> '' AND lineitem_usageenddate > lineitem_usagestartdate),
starts AS (
  SELECT DISTINCT modelid, lineitem_resourceid, s FROM periods p WHERE NOT EXISTS (
    SELECT 1 FROM periods q WHERE q.modelid = p.modelid AND q.lineitem_resourceid = p.lineitem_resourceid AND q.s < p.s AND q.e >= p.s)),
ranges AS (
  SELECT *, lead(s) OVER (PARTITION BY modelid, lineitem_resourceid ORDER BY s) AS next_start FROM starts),
runs AS (
  SELECT r.modelid, r.lineitem_resourceid, r.s AS run_start, max(p.e) AS run_end
  FROM ranges r JOIN periods p ON p.modelid = r.modelid AND p.lineitem_resourceid = r.lineitem_resourceid
    AND p.s >= r.s AND (r.next_start IS NULL OR p.s < r.next_start) GROUP BY ALL)
SELECT modelid, lineitem_resourceid, run_start, run_end, epoch(run_end - run_start) / 3600 AS run_hours,
  epoch(run_start - lag(run_end) OVER (PARTITION BY modelid, lineitem_resourceid ORDER BY run_start)) / 3600 AS pause_hours
FROM runs
"""
