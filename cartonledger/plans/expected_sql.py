"""Plain SQL statements of what the main queries return (DuckDB dialect).

They are written independently of the DataFrame code, row by row from the
rules, and serve as its test: the tables are registered as views under
their own names and each statement is compared with its query.
"""

from __future__ import annotations

# Unicode white space as Python sees it, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]"

_LENIENT = (
    "CASE WHEN regexp_full_match(regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g'), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g') AS DECIMAL(18,4)) END")


def lenient(x: str) -> str:
    return _LENIENT.format(x=x, ws=_WS)


def _pack(x: str) -> str:
    return ("TRY_CAST(NULLIF(regexp_extract(translate({x}, '０１２３４５６７８９', '0123456789'), "
            "'([0-9]+){ws}+(?i:bar)', 1), '') AS INTEGER)").format(x=x, ws=_WS)


CURRENT_FILES = """
cur AS (
  SELECT * FROM (SELECT DISTINCT branch_id, week, alloc_round, file_id, version, received_at
                 FROM form_files)
  QUALIFY row_number() OVER (PARTITION BY branch_id, week, alloc_round
                             ORDER BY version DESC, received_at DESC, file_id DESC) = 1),
sheets AS (SELECT DISTINCT file_id, sheet, sheet_no FROM form_cells),
satsh AS (SELECT c.branch_id, c.week, c.file_id, s.sheet, s.sheet_no FROM cur c
          JOIN sheets s USING (file_id) WHERE c.alloc_round = 'sat' AND s.sheet_no BETWEEN 4 AND 15),
wedsh AS (SELECT c.branch_id, c.week, c.file_id, s.sheet, s.sheet_no FROM cur c
          JOIN sheets s USING (file_id) WHERE c.alloc_round = 'wed'),
sel AS (SELECT branch_id, week, 'sat' AS alloc_round, file_id, sheet FROM satsh
        UNION ALL
        SELECT w.branch_id, w.week, 'wed', w.file_id, w.sheet FROM wedsh w
        JOIN satsh s ON s.branch_id = w.branch_id AND s.week = w.week AND s.sheet = w.sheet)"""

HEADERS = """
hdr AS (
  SELECT file_id, sheet, col_no, lower(value) AS header,
         CASE WHEN value IS NULL THEN NULL
              WHEN rn = 1 THEN lower(value)
              ELSE lower(value) || '.' || CAST(rn - 1 AS VARCHAR) END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sheet, lower(value)
                                     ORDER BY col_no) AS rn
        FROM form_cells WHERE row_no = 2)),
ldr AS (SELECT DISTINCT branch_id, leader FROM leaders),
own AS (
  SELECT h.file_id, h.sheet, h.col_no, l.leader, h.name
  FROM hdr h JOIN sel s ON s.file_id = h.file_id AND s.sheet = h.sheet
  JOIN ldr l ON l.branch_id = s.branch_id AND starts_with(h.name, l.leader)),
own_loc AS (
  SELECT *, CASE WHEN col_no >= min(CASE WHEN suffix(name, '.1') THEN col_no END)
                      OVER (PARTITION BY file_id, sheet, leader) THEN 'tx' ELSE 'ca' END AS location
  FROM own),
keycol AS (
  SELECT h.file_id, h.sheet,
         min(CASE WHEN h.name = 'sku' THEN h.col_no END) AS sku_col,
         min(CASE WHEN h.name = 'flavor' THEN h.col_no END) AS flavor_col
  FROM hdr h JOIN sel s ON s.file_id = h.file_id AND s.sheet = h.sheet GROUP BY 1, 2),
rowsk AS (
  SELECT c.file_id, c.sheet, c.row_no,
         max(CASE WHEN c.col_no = k.sku_col THEN c.value END) AS sku,
         max(CASE WHEN c.col_no = k.flavor_col THEN c.value END) AS flavor
  FROM form_cells c JOIN keycol k ON k.file_id = c.file_id AND k.sheet = c.sheet
  WHERE c.row_no >= 3 GROUP BY 1, 2, 3),
kept AS (
  SELECT r.*, s.branch_id, s.week, s.alloc_round FROM rowsk r
  JOIN sel s ON s.file_id = r.file_id AND s.sheet = r.sheet
  WHERE starts_with(r.sku, 'B') OR starts_with(r.sku, 'C')),
facts AS (
  SELECT k.branch_id, k.week, k.alloc_round, k.sheet, k.sku, o.leader, o.location,
         sum(""" + lenient("c.value") + """) AS qty
  FROM kept k
  JOIN form_cells c ON c.file_id = k.file_id AND c.sheet = k.sheet AND c.row_no = k.row_no
  JOIN own_loc o ON o.file_id = c.file_id AND o.sheet = c.sheet AND o.col_no = c.col_no
  GROUP BY ALL)"""

SALES = """
rmax AS (SELECT branch_id, sales, min(row_no) AS pos, max(row_no) AS last_row
         FROM sales_roster WHERE sales IS NOT NULL GROUP BY ALL),
rd AS (SELECT m.branch_id, m.sales, m.pos, r.team FROM rmax m
       JOIN sales_roster r ON r.branch_id = m.branch_id AND r.row_no = m.last_row),
sp AS (SELECT DISTINCT branch_id, sales_person FROM sales_orders),
cand AS (SELECT sp.branch_id, sp.sales_person, rd.sales, rd.team,
                row_number() OVER (PARTITION BY sp.branch_id, sp.sales_person ORDER BY rd.pos) AS rn
         FROM sp JOIN rd ON rd.branch_id = sp.branch_id AND contains(sp.sales_person, rd.sales)),
tl AS (SELECT sp.branch_id, sp.sales_person, c.sales AS matched,
              CASE WHEN c.sales IS NULL THEN 'Unknown' ELSE c.team END AS team
       FROM sp LEFT JOIN cand c ON c.branch_id = sp.branch_id
            AND c.sales_person IS NOT DISTINCT FROM sp.sales_person AND c.rn = 1),
lines AS (
  SELECT s.*,
         CASE WHEN starts_with(lower(warehouse), 'ca') THEN 'ca'
              WHEN starts_with(lower(warehouse), 'tx') THEN 'tx' END AS location,
         CASE WHEN usage_unit = 'box' THEN 'carton' ELSE usage_unit END AS unit,
         CASE WHEN usage_unit = 'box'
              THEN CAST(CAST(round_even(""" + _pack("item_name") + """ * quantity / 200.0, 0)
                   AS BIGINT) AS DECIMAL(18,4))
              ELSE TRY_CAST(quantity AS DECIMAL(18,4)) END AS counted
  FROM sales_orders s),
sold AS (
  SELECT l.branch_id, l.week, l.sku, lower(t.team) AS leader, l.location,
         coalesce(sum(l.counted), 0) AS sold
  FROM lines l JOIN tl t ON t.branch_id = l.branch_id
       AND t.sales_person IS NOT DISTINCT FROM l.sales_person
  JOIN (SELECT DISTINCT branch_id, leader FROM leaders) d
       ON d.branch_id = l.branch_id AND d.leader = lower(t.team)
  WHERE l.location IS NOT NULL AND l.unit = 'carton'
  GROUP BY ALL)"""

EXTRA = """
extra AS (
  SELECT x.branch_id, x.week, x.sku, x.leader, x.location, coalesce(sum(x.qty), 0) AS qty
  FROM (SELECT branch_id, week, sku, lower(manager) AS leader, 'ca' AS location,
               """ + lenient("ca_allo") + """ AS qty FROM additional_allocations
        UNION ALL
        SELECT branch_id, week, sku, lower(manager), 'tx',
               """ + lenient("tx_allo") + """ FROM additional_allocations) x
  JOIN (SELECT DISTINCT branch_id, leader FROM leaders) d
       ON d.branch_id = x.branch_id AND d.leader = x.leader
  WHERE x.sku IS NOT NULL
  GROUP BY ALL)"""

BALANCE = """
skus AS (
  SELECT branch_id, week, sheet, sku,
         coalesce(min(CASE WHEN alloc_round = 'sat' THEN flavor END),
                  min(CASE WHEN alloc_round = 'wed' THEN flavor END)) AS flavor
  FROM kept GROUP BY ALL),
dense AS (
  SELECT s.*, l.leader, loc.location FROM skus s
  JOIN (SELECT DISTINCT branch_id, leader FROM leaders) l USING (branch_id)
  CROSS JOIN (VALUES ('ca'), ('tx')) loc(location)),
bal AS (
  SELECT d.branch_id, d.week, d.sheet, d.sku, d.leader, d.location, d.flavor,
         coalesce(fs.qty, 0) AS sat, coalesce(fw.qty, 0) AS wed,
         coalesce(e.qty, 0) AS extra, coalesce(so.sold, 0) AS sold
  FROM dense d
  LEFT JOIN facts fs ON fs.alloc_round = 'sat' AND fs.branch_id = d.branch_id
       AND fs.week = d.week AND fs.sheet = d.sheet AND fs.sku = d.sku
       AND fs.leader = d.leader AND fs.location = d.location
  LEFT JOIN facts fw ON fw.alloc_round = 'wed' AND fw.branch_id = d.branch_id
       AND fw.week = d.week AND fw.sheet = d.sheet AND fw.sku = d.sku
       AND fw.leader = d.leader AND fw.location = d.location
  LEFT JOIN extra e ON e.branch_id = d.branch_id AND e.week = d.week AND e.sku = d.sku
       AND e.leader = d.leader AND e.location = d.location
  LEFT JOIN sold so ON so.branch_id = d.branch_id AND so.week = d.week AND so.sku = d.sku
       AND so.leader = d.leader AND so.location = d.location)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


ALLOCATION_BALANCE = _with(CURRENT_FILES, HEADERS, SALES, EXTRA, BALANCE) + """
SELECT branch_id, week, sheet, sku, leader, location, flavor,
       CAST(sat AS DECIMAL(18,4)) AS sat, CAST(wed AS DECIMAL(18,4)) AS wed,
       CAST(extra AS DECIMAL(18,4)) AS extra, CAST(sold AS DECIMAL(18,4)) AS sold,
       CAST(sat + wed + extra - sold AS DECIMAL(18,4)) AS total
FROM bal"""

CARTONS_SOLD = _with(SALES) + """
SELECT branch_id, week, sku, leader, location, CAST(sold AS DECIMAL(18,4)) AS sold FROM sold"""

TEAM_LOOKUP = _with(SALES) + "SELECT branch_id, sales_person, matched, team FROM tl"

ROSTER_DEDUPE = _with(SALES) + "SELECT branch_id, sales, pos, team FROM rd"

ADDITIONAL_BY_SKU = _with(EXTRA) + """
SELECT branch_id, week, sku, leader, location, CAST(qty AS DECIMAL(18,4)) AS qty FROM extra"""

ALLOCATION_LONG = _with(CURRENT_FILES, HEADERS) + """,
rskus AS (SELECT branch_id, week, alloc_round, sheet, sku, min(flavor) AS flavor
          FROM kept GROUP BY ALL)
SELECT r.branch_id, r.week, r.alloc_round, r.sheet, r.sku, l.leader, loc.location, r.flavor,
       CAST(coalesce(f.qty, 0) AS DECIMAL(18,4)) AS qty
FROM rskus r JOIN (SELECT DISTINCT branch_id, leader FROM leaders) l USING (branch_id)
CROSS JOIN (VALUES ('ca'), ('tx')) loc(location)
LEFT JOIN facts f ON f.branch_id = r.branch_id AND f.week = r.week
     AND f.alloc_round = r.alloc_round AND f.sheet = r.sheet AND f.sku = r.sku
     AND f.leader = l.leader AND f.location = loc.location"""

LEADER_COLUMNS = _with(CURRENT_FILES, HEADERS) + """
SELECT o.file_id, o.sheet, o.col_no, o.leader, s.branch_id, s.week, s.alloc_round, o.name,
       o.location
FROM own_loc o JOIN sel s ON s.file_id = o.file_id AND s.sheet = o.sheet"""

FORM_VERSION_SELECT = """
SELECT branch_id, week, alloc_round, file_id, version, received_at,
       CAST(n_versions AS INTEGER) AS n_versions
FROM (SELECT *, count(DISTINCT version) OVER (PARTITION BY branch_id, week, alloc_round)
                AS n_versions,
             row_number() OVER (PARTITION BY branch_id, week, alloc_round
                                ORDER BY version DESC, received_at DESC, file_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM form_files))
WHERE rn = 1"""

SHEET_PAIRING = _with(CURRENT_FILES) + """
SELECT s.branch_id, s.week, s.sheet, s.file_id AS sat_file_id, s.sheet_no AS sat_sheet_no,
       w.file_id AS wed_file_id, w.sheet_no AS wed_sheet_no
FROM satsh s LEFT JOIN wedsh w ON w.branch_id = s.branch_id AND w.week = s.week
     AND w.sheet = s.sheet"""

PACK_SIZE = ("SELECT DISTINCT item_name, " + _pack("item_name")
             + " AS pack FROM sales_orders WHERE item_name IS NOT NULL")

LENIENT_NUMBER = ("SELECT file_id, sheet, row_no, col_no, " + lenient("value")
                  + " AS number FROM form_cells WHERE row_no >= 3")

HEADER_DEDUPE = _with(HEADERS.split("ldr AS")[0].rstrip().rstrip(",")) + """
SELECT file_id, sheet, col_no, header, name FROM hdr"""

LATE_SALES_LINES = """
SELECT branch_id, week, count(*) AS n_lines,
       count(*) FILTER (WHERE order_ts < CAST(week AS TIMESTAMP)) AS n_late,
       min(order_ts) FILTER (WHERE order_ts < CAST(week AS TIMESTAMP)) AS first_late_ts
FROM sales_orders GROUP BY ALL"""

SALES_DEDUPE = """
SELECT order_no, line_no, any_value(branch_id) AS branch_id, any_value(week) AS week,
       count(*) AS copies
FROM sales_orders GROUP BY ALL HAVING count(*) > 1"""

def _over_balance(select: str) -> str:
    """A statement reading the balance as ``ab``."""
    return f"WITH ab AS ({ALLOCATION_BALANCE})\n{select}"


NEGATIVE_BALANCE_ALERTS = _over_balance("""
SELECT *, CAST(-total AS DECIMAL(18,4)) AS shortfall FROM ab WHERE total < 0""")

LEADER_WEEK_SUMMARY = _over_balance("""
SELECT branch_id, week, leader, location, sum(sat) AS sat, sum(wed) AS wed,
       sum(extra) AS extra, sum(sold) AS sold, sum(total) AS total, count(*) AS n_rows,
       count(*) FILTER (WHERE total < 0) AS n_negative
FROM ab GROUP BY ALL""")

SHEET_WEEK_SUMMARY = _over_balance("""
SELECT branch_id, week, sheet, count(DISTINCT sku) AS n_skus, sum(sat) AS sat,
       sum(wed) AS wed, sum(extra) AS extra, sum(sold) AS sold, sum(total) AS total
FROM ab GROUP BY ALL""")

SIDE_BY_SIDE = _over_balance("""
SELECT c.branch_id, c.week, c.sheet, c.sku, c.leader, c.flavor,
       c.sat AS ca_sat, c.wed AS ca_wed, c.extra AS ca_extra, c.sold AS ca_sold,
       c.total AS ca_total, t.sat AS tx_sat, t.wed AS tx_wed, t.extra AS tx_extra,
       t.sold AS tx_sold, t.total AS tx_total
FROM ab c JOIN ab t ON t.branch_id = c.branch_id AND t.week = c.week AND t.sheet = c.sheet
     AND t.sku = c.sku AND t.leader = c.leader
WHERE c.location = 'ca' AND t.location = 'tx'""")

SELL_THROUGH = _over_balance("""
SELECT branch_id, week, leader, location, sum(sat + wed + extra) AS allocated,
       sum(sold) AS sold,
       CASE WHEN sum(sat + wed + extra) = 0 THEN NULL
            ELSE CAST(sum(sold) AS DOUBLE) / CAST(sum(sat + wed + extra) AS DOUBLE) END AS ratio
FROM ab GROUP BY ALL""")

BALANCE_RUNNING_TOTAL = _over_balance("""
SELECT branch_id, week, sheet, sku, leader, location, total,
       sum(total) OVER w AS running_total, CAST(count(*) OVER w AS INTEGER) AS weeks_seen
FROM ab
WINDOW w AS (PARTITION BY branch_id, sheet, sku, leader, location ORDER BY week
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

OVERSOLD_TOP_SKUS = _over_balance("""
SELECT * FROM (
  SELECT branch_id, week,
         CAST(row_number() OVER (PARTITION BY branch_id, week ORDER BY total, sheet, sku)
              AS INTEGER) AS rank,
         sheet, sku, total
  FROM (SELECT branch_id, week, sheet, sku, sum(total) AS total FROM ab GROUP BY ALL)
  WHERE total < 0)
WHERE rank <= 10""")

ALLOCATION_WEEK_CHANGE = _over_balance("""
SELECT branch_id, week, sheet, sku, leader, location, allocated,
       lag(week) OVER w AS prev_week, lag(allocated) OVER w AS prev_allocated,
       allocated - lag(allocated) OVER w AS change
FROM (SELECT *, sat + wed + extra AS allocated FROM ab)
WINDOW w AS (PARTITION BY branch_id, sheet, sku, leader, location ORDER BY week)""")

_BOX_CARTONS = ("CAST(round_even(" + _pack("item_name") + " * quantity / 200.0, 0) AS BIGINT)")

BOX_TO_CARTON = """
SELECT order_no, line_no, """ + _pack("item_name") + """ AS pack, quantity,
       """ + _BOX_CARTONS + """ AS cartons
FROM (SELECT DISTINCT order_no, line_no, item_name, quantity FROM sales_orders
      WHERE usage_unit = 'box')"""

UNIT_NORMALIZE = """
SELECT order_no, line_no,
       CASE WHEN usage_unit = 'box' THEN 'carton' ELSE usage_unit END AS unit,
       CASE WHEN usage_unit = 'box' THEN CAST(""" + _BOX_CARTONS + """ AS DECIMAL(18,4))
            ELSE TRY_CAST(quantity AS DECIMAL(18,4)) END AS amount
FROM (SELECT DISTINCT order_no, line_no, item_name, quantity, usage_unit FROM sales_orders)"""

WAREHOUSE_FILTER = """
SELECT warehouse,
       CASE WHEN starts_with(lower(warehouse), 'ca') THEN 'ca'
            WHEN starts_with(lower(warehouse), 'tx') THEN 'tx' END AS location
FROM (SELECT DISTINCT warehouse FROM sales_orders)"""

LATE_FORMS = """
WITH f AS (SELECT DISTINCT file_id, branch_id, week, alloc_round, version, received_at
           FROM form_files),
pick AS (SELECT file_id FROM f
         QUALIFY row_number() OVER (PARTITION BY branch_id, week, alloc_round
                                    ORDER BY version DESC, received_at DESC, file_id DESC) = 1)
SELECT f.*, CAST(floor(epoch(received_at - CAST(week AS TIMESTAMP)) / 86400) AS INTEGER)
              AS delay_days,
       f.file_id IN (SELECT file_id FROM pick) AS current
FROM f
WHERE floor(epoch(received_at - CAST(week AS TIMESTAMP)) / 86400) >= 7"""

DISTINCT_SKUS = _with(CURRENT_FILES, HEADERS) + """
SELECT s.branch_id, s.week, s.sheet, count(DISTINCT k.sku) AS n_skus
FROM satsh s LEFT JOIN kept k ON k.branch_id = s.branch_id AND k.week = s.week
     AND k.sheet = s.sheet
GROUP BY ALL"""

UNATTRIBUTED_SALES = _with(SALES) + """
SELECT l.branch_id, l.week, l.sales_person, t.team, count(*) AS lines,
       CAST(coalesce(sum(l.counted), 0) AS DECIMAL(18,4)) AS cartons
FROM lines l JOIN tl t ON t.branch_id = l.branch_id
     AND t.sales_person IS NOT DISTINCT FROM l.sales_person
LEFT JOIN (SELECT DISTINCT branch_id, leader FROM leaders) d
     ON d.branch_id = l.branch_id AND d.leader = lower(t.team)
WHERE l.location IS NOT NULL AND l.unit = 'carton' AND d.leader IS NULL
GROUP BY ALL"""


SKU_PREFIX_FILTER = _with(CURRENT_FILES, HEADERS) + """
SELECT file_id, sheet, row_no, sku FROM kept"""

_ROW_SUM = _with(CURRENT_FILES, HEADERS) + """,
cellq AS (
  SELECT c.file_id, c.sheet, c.row_no, o.leader, o.location,
         sum(""" + lenient("c.value") + """) AS q
  FROM form_cells c
  JOIN own_loc o ON o.file_id = c.file_id AND o.sheet = c.sheet AND o.col_no = c.col_no
  WHERE c.row_no >= 3 GROUP BY ALL),
rs AS (
  SELECT k.file_id, k.sheet, k.row_no, l.leader, loc.location, k.sku,
         CAST(coalesce(q.q, 0) AS DECIMAL(18,4)) AS qty
  FROM kept k JOIN ldr l ON l.branch_id = k.branch_id
  CROSS JOIN (VALUES ('ca'), ('tx')) loc(location)
  LEFT JOIN cellq q ON q.file_id = k.file_id AND q.sheet = k.sheet AND q.row_no = k.row_no
       AND q.leader = l.leader AND q.location = loc.location)
"""

ROW_SUM = _ROW_SUM + "SELECT * FROM rs"

SKU_WINDOW_TOTAL = _ROW_SUM + """
SELECT file_id, sheet, row_no, leader, location, sku, qty AS row_qty,
       sum(qty) OVER (PARTITION BY file_id, sheet, sku, leader, location) AS sku_qty
FROM rs"""

ROUNDS_OUTER_JOIN = f"""
WITH al AS ({ALLOCATION_LONG}),
s AS (SELECT * FROM al WHERE alloc_round = 'sat'),
w AS (SELECT * FROM al WHERE alloc_round = 'wed')
SELECT coalesce(s.branch_id, w.branch_id) AS branch_id, coalesce(s.week, w.week) AS week,
       coalesce(s.sheet, w.sheet) AS sheet, coalesce(s.sku, w.sku) AS sku,
       coalesce(s.leader, w.leader) AS leader, coalesce(s.location, w.location) AS location,
       s.qty AS sat_qty, w.qty AS wed_qty, s.flavor AS sat_flavor, w.flavor AS wed_flavor
FROM s FULL JOIN w ON s.branch_id = w.branch_id AND s.week = w.week AND s.sheet = w.sheet
     AND s.sku = w.sku AND s.leader = w.leader AND s.location = w.location"""

SHEET_RANGE = _with(CURRENT_FILES) + """
SELECT branch_id, week, file_id, sheet, sheet_no FROM satsh"""

SHEET_DIFF = _with(CURRENT_FILES) + """,
rs AS (SELECT DISTINCT c.branch_id, c.week, c.alloc_round, s.sheet
       FROM cur c JOIN sheets s USING (file_id)),
wk AS (SELECT branch_id, week FROM rs GROUP BY ALL
       HAVING count(DISTINCT alloc_round) FILTER (WHERE alloc_round IN ('sat', 'wed')) = 2)
SELECT a.branch_id, a.week, a.sheet, a.alloc_round AS only_in
FROM rs a JOIN wk USING (branch_id, week)
WHERE a.alloc_round IN ('sat', 'wed')
  AND NOT EXISTS (SELECT 1 FROM rs b WHERE b.branch_id = a.branch_id AND b.week = a.week
                  AND b.sheet = a.sheet AND b.alloc_round IN ('sat', 'wed')
                  AND b.alloc_round <> a.alloc_round)"""

HEADER_LOWERCASE = """
SELECT file_id, sheet, col_no, lower(value) AS header FROM form_cells WHERE row_no = 2"""

COLUMN_DIFF = _with(CURRENT_FILES, HEADERS) + """,
pair AS (SELECT s.branch_id, s.week, s.sheet, s.file_id AS sf, w.file_id AS wf
         FROM satsh s JOIN wedsh w ON w.branch_id = s.branch_id AND w.week = s.week
              AND w.sheet = s.sheet),
names AS (
  SELECT DISTINCT p.branch_id, p.week, p.sheet, 'sat' AS rnd, h.name FROM pair p
  JOIN hdr h ON h.file_id = p.sf AND h.sheet = p.sheet WHERE h.name IS NOT NULL
  UNION
  SELECT DISTINCT p.branch_id, p.week, p.sheet, 'wed', h.name FROM pair p
  JOIN hdr h ON h.file_id = p.wf AND h.sheet = p.sheet WHERE h.name IS NOT NULL)
SELECT a.branch_id, a.week, a.sheet, a.name,
       CASE WHEN a.rnd = 'sat' THEN 'wed' ELSE 'sat' END AS missing_in
FROM names a
WHERE NOT EXISTS (SELECT 1 FROM names b WHERE b.branch_id = a.branch_id AND b.week = a.week
                  AND b.sheet = a.sheet AND b.name = a.name AND b.rnd <> a.rnd)"""


_PAIR_COLUMNS = _with(CURRENT_FILES, HEADERS) + """,
pair AS (SELECT s.branch_id, s.week, s.sheet, s.file_id AS sf, w.file_id AS wf
         FROM satsh s JOIN wedsh w ON w.branch_id = s.branch_id AND w.week = s.week
              AND w.sheet = s.sheet),
cols AS (
  SELECT p.branch_id, p.week, p.sheet, 'sat' AS rnd, h.name, h.col_no FROM pair p
  JOIN hdr h ON h.file_id = p.sf AND h.sheet = p.sheet WHERE h.name IS NOT NULL
  UNION ALL
  SELECT p.branch_id, p.week, p.sheet, 'wed', h.name, h.col_no FROM pair p
  JOIN hdr h ON h.file_id = p.wf AND h.sheet = p.sheet WHERE h.name IS NOT NULL),
rnds AS (SELECT * FROM (VALUES ('sat'), ('wed')) r(rnd)),
allnames AS (SELECT DISTINCT branch_id, week, sheet, name FROM cols)
"""

SCHEMA_ALIGN = _PAIR_COLUMNS + """
SELECT a.branch_id, a.week, a.sheet, r.rnd AS alloc_round, a.name,
       NOT EXISTS (SELECT 1 FROM cols c WHERE c.branch_id = a.branch_id AND c.week = a.week
                   AND c.sheet = a.sheet AND c.rnd = r.rnd AND c.name = a.name) AS added
FROM allnames a CROSS JOIN rnds r"""

COLUMN_ORDER = _PAIR_COLUMNS + """,
anchored AS (
  SELECT o.branch_id, o.week, o.sheet, r.rnd, o.name, o.col_no,
         (SELECT arg_max(m.col_no, y.col_no) FROM cols y
          JOIN cols m ON m.branch_id = y.branch_id AND m.week = y.week AND m.sheet = y.sheet
               AND m.name = y.name AND m.rnd = r.rnd
          WHERE y.branch_id = o.branch_id AND y.week = o.week AND y.sheet = o.sheet
            AND y.rnd = o.rnd AND y.col_no < o.col_no) AS anchor_col
  FROM cols o JOIN rnds r ON r.rnd <> o.rnd
  WHERE NOT EXISTS (SELECT 1 FROM cols m WHERE m.branch_id = o.branch_id AND m.week = o.week
                    AND m.sheet = o.sheet AND m.rnd = r.rnd AND m.name = o.name)),
placed AS (
  SELECT branch_id, week, sheet, rnd, name, col_no AS k1, 0 AS k2, 0 AS k3, false AS added
  FROM cols
  UNION ALL
  SELECT branch_id, week, sheet, rnd, name, coalesce(anchor_col, 0), 1, col_no, true
  FROM anchored)
SELECT branch_id, week, sheet, rnd AS alloc_round, name,
       CAST(row_number() OVER (PARTITION BY branch_id, week, sheet, rnd ORDER BY k1, k2, k3)
            AS INTEGER) AS pos,
       added
FROM placed"""

TEMPLATE_COMPLETE = _with(CURRENT_FILES, HEADERS) + """
SELECT s.branch_id, s.week, s.alloc_round, s.sheet, l.leader, loc.location
FROM sel s JOIN ldr l ON l.branch_id = s.branch_id
CROSS JOIN (VALUES ('ca'), ('tx')) loc(location)
WHERE NOT EXISTS (SELECT 1 FROM own_loc o WHERE o.file_id = s.file_id AND o.sheet = s.sheet
                  AND o.leader = l.leader AND o.location = loc.location)"""

MISSING_ROUNDS = _with(CURRENT_FILES) + """,
bw AS (SELECT branch_id, week FROM form_files
       UNION SELECT branch_id, week FROM additional_allocations
       UNION SELECT branch_id, week FROM sales_orders),
flags AS (
  SELECT b.branch_id, b.week,
         EXISTS (SELECT 1 FROM cur c WHERE c.branch_id = b.branch_id AND c.week = b.week
                 AND c.alloc_round = 'sat'
                 AND c.file_id IN (SELECT file_id FROM form_cells)) AS has_sat,
         EXISTS (SELECT 1 FROM cur c WHERE c.branch_id = b.branch_id AND c.week = b.week
                 AND c.alloc_round = 'wed'
                 AND c.file_id IN (SELECT file_id FROM form_cells)) AS has_wed,
         EXISTS (SELECT 1 FROM additional_allocations a WHERE a.branch_id = b.branch_id
                 AND a.week = b.week) AS has_additional,
         EXISTS (SELECT 1 FROM sales_orders o WHERE o.branch_id = b.branch_id
                 AND o.week = b.week) AS has_sales
  FROM bw b)
SELECT * FROM flags WHERE NOT (has_sat AND has_wed AND has_additional AND has_sales)"""

_UNMATCHED = _with(CURRENT_FILES, HEADERS, SALES, EXTRA) + """,
onform AS (SELECT DISTINCT branch_id, week, sku FROM kept),
unmatched AS (
  SELECT branch_id, week, sku, leader, location, 'sold' AS source,
         CAST(sold AS DECIMAL(18,4)) AS qty FROM sold
  WHERE NOT EXISTS (SELECT 1 FROM onform f WHERE f.branch_id = sold.branch_id
                    AND f.week = sold.week AND f.sku = sold.sku)
  UNION ALL
  SELECT branch_id, week, sku, leader, location, 'extra', CAST(qty AS DECIMAL(18,4))
  FROM extra
  WHERE NOT EXISTS (SELECT 1 FROM onform f WHERE f.branch_id = extra.branch_id
                    AND f.week = extra.week AND f.sku = extra.sku))
"""

UNMATCHED_SALES_SKUS = _UNMATCHED + "SELECT * FROM unmatched"

SKU_ON_MANY_SHEETS = _with(CURRENT_FILES, HEADERS) + """
SELECT branch_id, week, sku, CAST(count(DISTINCT sheet) AS INTEGER) AS n_sheets,
       list_sort(list(DISTINCT sheet)) AS sheets
FROM kept GROUP BY ALL HAVING count(DISTINCT sheet) >= 2"""

ROSTER_CONFLICTS = _with(SALES) + """
SELECT r.branch_id, r.sales, 'repeated' AS kind, CAST(NULL AS VARCHAR) AS other,
       CAST(count(DISTINCT s.team) AS INTEGER) AS n_teams
FROM rd r JOIN sales_roster s ON s.branch_id = r.branch_id AND s.sales = r.sales
GROUP BY r.branch_id, r.sales HAVING count(*) > 1
UNION ALL
SELECT a.branch_id, a.sales, 'contained', b.sales, CAST(NULL AS INTEGER)
FROM rd a JOIN rd b ON b.branch_id = a.branch_id AND b.sales <> a.sales
     AND contains(b.sales, a.sales) AND a.pos < b.pos"""

SOLD_RECONCILIATION = _with(CURRENT_FILES, HEADERS, SALES, EXTRA, BALANCE) + """,
onform AS (SELECT DISTINCT branch_id, week, sku FROM kept),
per_week AS (
  SELECT s.branch_id, s.week, sum(s.sold) AS sold_total,
         coalesce(sum(s.sold) FILTER (WHERE f.sku IS NULL), 0) AS sold_off_forms
  FROM sold s LEFT JOIN onform f ON f.branch_id = s.branch_id AND f.week = s.week
       AND f.sku = s.sku
  GROUP BY ALL),
in_bal AS (SELECT branch_id, week, sum(sold) AS sold_in_balance FROM bal GROUP BY ALL)
SELECT p.branch_id, p.week, CAST(p.sold_total AS DECIMAL(18,4)) AS sold_total,
       CAST(p.sold_off_forms AS DECIMAL(18,4)) AS sold_off_forms,
       CAST(coalesce(b.sold_in_balance, 0) AS DECIMAL(18,4)) AS sold_in_balance
FROM per_week p LEFT JOIN in_bal b USING (branch_id, week)"""


# Report column names and bilingual labels, in report order; {L} is the leader.
REPORT_LABELS = """
SELECT l.branch_id, l.leader, CAST(t.position AS INTEGER) AS position, t.col AS "column",
       replace(t.tpl, '{L}', l.leader) AS label
FROM (SELECT DISTINCT branch_id, leader FROM leaders) l
CROSS JOIN (VALUES
  (1, 'sku', 'sku'),
  (2, 'flavor', 'flavor/口味'),
  (3, 'ca_sat', 'ca {L} Sat/周六'),
  (4, 'ca_wed', 'ca {L} Wed/周三'),
  (5, 'ca_extra', 'ca {L} Additional/额外分配'),
  (6, 'ca_sold', 'ca {L} quantity'),
  (7, 'ca_total', 'ca {L} Total/总数'),
  (8, 'tx_sat', 'tx {L} Sat/周六'),
  (9, 'tx_wed', 'tx {L} Wed/周三'),
  (10, 'tx_extra', 'tx {L} Additional/额外分配'),
  (11, 'tx_sold', 'tx {L} quantity'),
  (12, 'tx_total', 'tx {L} Total/总数')) t(position, col, tpl)"""

FORM_VALIDATION = _with(CURRENT_FILES, HEADERS) + """,
findings AS (
  SELECT s.file_id, s.sheet, 2 AS row_no, 0 AS col_no, 'no_sku_column' AS problem
  FROM sel s
  WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.file_id = s.file_id AND h.sheet = s.sheet
                    AND h.name = 'sku')
  UNION ALL
  SELECT r.file_id, r.sheet, r.row_no, k.sku_col, 'rejected_sku'
  FROM rowsk r JOIN keycol k ON k.file_id = r.file_id AND k.sheet = r.sheet
  WHERE r.sku IS NOT NULL AND NOT (starts_with(r.sku, 'B') OR starts_with(r.sku, 'C'))
  UNION ALL
  SELECT a.file_id, a.sheet, a.row_no, k.sku_col, 'repeated_sku'
  FROM kept a JOIN keycol k ON k.file_id = a.file_id AND k.sheet = a.sheet
  WHERE EXISTS (SELECT 1 FROM kept b WHERE b.file_id = a.file_id AND b.sheet = a.sheet
                AND b.sku = a.sku AND b.row_no < a.row_no)
  UNION ALL
  SELECT c.file_id, c.sheet, c.row_no, c.col_no, 'bad_number'
  FROM kept k JOIN form_cells c ON c.file_id = k.file_id AND c.sheet = k.sheet
       AND c.row_no = k.row_no
  WHERE c.value IS NOT NULL AND """ + lenient("c.value") + """ IS NULL
    AND EXISTS (SELECT 1 FROM own_loc o WHERE o.file_id = c.file_id AND o.sheet = c.sheet
                AND o.col_no = c.col_no))
SELECT DISTINCT file_id, sheet, CAST(row_no AS INTEGER) AS row_no,
       CAST(col_no AS INTEGER) AS col_no, problem
FROM findings"""

FORM_REVISION_DIFF = """
WITH f AS (SELECT DISTINCT file_id, branch_id, week, alloc_round, version, received_at
           FROM form_files WHERE file_id IN (SELECT file_id FROM form_cells)),
seq AS (SELECT *, lag(file_id) OVER w AS prev_file, lag(version) OVER w AS prev_version
        FROM f WINDOW w AS (PARTITION BY branch_id, week, alloc_round
                            ORDER BY version, received_at, file_id)),
pairs AS (SELECT * FROM seq WHERE prev_file IS NOT NULL),
cells AS (SELECT DISTINCT file_id, sheet, row_no, col_no, value FROM form_cells),
newc AS (SELECT p.file_id AS pf, c.sheet, c.row_no, c.col_no, c.value
         FROM pairs p JOIN cells c ON c.file_id = p.file_id),
oldc AS (SELECT p.file_id AS pf, c.sheet, c.row_no, c.col_no, c.value
         FROM pairs p JOIN cells c ON c.file_id = p.prev_file),
diff AS (
  SELECT coalesce(n.pf, o.pf) AS pf, coalesce(n.sheet, o.sheet) AS sheet,
         coalesce(n.row_no, o.row_no) AS row_no, coalesce(n.col_no, o.col_no) AS col_no,
         o.value AS old_value, n.value AS new_value,
         CASE WHEN o.pf IS NULL THEN 'added' WHEN n.pf IS NULL THEN 'removed'
              ELSE 'changed' END AS change
  FROM newc n FULL JOIN oldc o ON o.pf = n.pf AND o.sheet = n.sheet AND o.row_no = n.row_no
       AND o.col_no = n.col_no
  WHERE o.pf IS NULL OR n.pf IS NULL OR o.value IS DISTINCT FROM n.value)
SELECT p.branch_id, p.week, p.alloc_round, p.version, p.prev_version, d.sheet, d.row_no,
       d.col_no, d.old_value, d.new_value, d.change
FROM diff d JOIN pairs p ON p.file_id = d.pf"""

SALES_QUARANTINE = _with(SALES) + """,
one AS (SELECT order_no, line_no, any_value(branch_id) AS branch_id, any_value(week) AS week,
               any_value(sales_person) AS sales_person, any_value(location) AS location,
               any_value(unit) AS unit, any_value(usage_unit) AS usage_unit,
               any_value(item_name) AS item_name, any_value(counted) AS counted,
               count(*) AS copies
        FROM lines GROUP BY order_no, line_no),
why AS (
  SELECT o.*,
         CASE WHEN o.location IS NULL THEN 'no_location'
              WHEN o.unit IS DISTINCT FROM 'carton' THEN 'unit_ignored'
              WHEN o.usage_unit = 'box' AND """ + _pack("o.item_name") + """ IS NULL
                   THEN 'no_pack_size'
              WHEN o.counted IS NULL THEN 'null_quantity'
              WHEN t.team = 'Unknown' THEN 'unknown_team'
              WHEN d.leader IS NULL THEN 'not_leader' END AS reason
  FROM one o JOIN tl t ON t.branch_id = o.branch_id
       AND t.sales_person IS NOT DISTINCT FROM o.sales_person
  LEFT JOIN (SELECT DISTINCT branch_id, leader FROM leaders) d
       ON d.branch_id = o.branch_id AND d.leader = lower(t.team))
SELECT order_no, line_no, branch_id, week, reason, copies FROM why WHERE reason IS NOT NULL"""


SALESPERSON_ALIAS_GROUPS = """
WITH RECURSIVE
v AS (SELECT DISTINCT branch_id, sales_person,
             lower(regexp_replace(sales_person, '^""" + _WS + """+|""" + _WS + """+$', '', 'g'))
             AS form
      FROM sales_orders WHERE sales_person IS NOT NULL),
f AS (SELECT DISTINCT branch_id, form FROM v WHERE form <> ''),
e AS (SELECT a.branch_id, a.form AS a, b.form AS b FROM f a JOIN f b
      ON a.branch_id = b.branch_id AND a.form <> b.form
      AND (contains(a.form, b.form) OR contains(b.form, a.form))),
reach(branch_id, node, other) AS (
  SELECT branch_id, form, form FROM f
  UNION
  SELECT r.branch_id, r.node, e.b FROM reach r
  JOIN e ON e.branch_id = r.branch_id AND e.a = r.other),
grp AS (SELECT branch_id, node, min(other) AS group_name FROM reach GROUP BY ALL)
SELECT v.branch_id, v.sales_person, g.group_name,
       CAST(count(*) OVER (PARTITION BY v.branch_id, g.group_name) AS INTEGER) AS group_size
FROM v JOIN grp g ON g.branch_id = v.branch_id AND g.node = v.form"""


# Rounds whose two highest distinct versions both have cells, with the top version.
_RESENT = """
SELECT branch_id, week, alloc_round, max(version) AS top FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id, week, alloc_round
                               ORDER BY version DESC) AS r
  FROM (SELECT f.branch_id, f.week, f.alloc_round, f.version, count(c.file_id) AS stored
        FROM form_files f LEFT JOIN (SELECT DISTINCT file_id FROM form_cells) c
          ON c.file_id = f.file_id GROUP BY ALL))
WHERE r <= 2 AND stored > 0 GROUP BY branch_id, week, alloc_round HAVING count(*) = 2"""


def _balance_without_top(rnd: str) -> str:
    """The balance with that round's top-version files of re-sent rounds left out."""
    dropped = (f"SELECT f.file_id FROM form_files f JOIN ({_RESENT}) t "
               f"ON t.branch_id = f.branch_id AND t.week = f.week "
               f"AND t.alloc_round = f.alloc_round "
               f"WHERE t.alloc_round = '{rnd}' AND f.version >= t.top")
    return ALLOCATION_BALANCE.replace(
        "FROM form_files", f"FROM form_files WHERE file_id NOT IN ({dropped})")


def _version_delta(rnd: str) -> str:
    weeks = (f"EXISTS (SELECT 1 FROM ({_RESENT}) t WHERE t.alloc_round = '{rnd}' "
             "AND t.branch_id = {x}.branch_id AND t.week = {x}.week)")
    return f"""
SELECT coalesce(o.branch_id, n.branch_id) AS branch_id, coalesce(o.week, n.week) AS week,
       '{rnd}' AS alloc_round, coalesce(o.sheet, n.sheet) AS sheet,
       coalesce(o.sku, n.sku) AS sku, coalesce(o.leader, n.leader) AS leader,
       coalesce(o.location, n.location) AS location, o.total AS old_total, n.total AS new_total
FROM (SELECT * FROM ({_balance_without_top(rnd)}) x WHERE {weeks.format(x="x")}) o
FULL JOIN (SELECT * FROM ({ALLOCATION_BALANCE}) y WHERE {weeks.format(x="y")}) n
  ON o.branch_id = n.branch_id AND o.week = n.week AND o.sheet = n.sheet AND o.sku = n.sku
     AND o.leader = n.leader AND o.location = n.location
WHERE o.total IS DISTINCT FROM n.total"""


BALANCE_VERSION_DELTA = _version_delta("sat") + "\nUNION ALL\n" + _version_delta("wed")


LEADER_HEADER_REPAIR = r"""
WITH files AS (SELECT DISTINCT file_id, branch_id FROM district_files),
listed AS (SELECT DISTINCT branch_id, leader FROM district_leaders WHERE leader IS NOT NULL),
heads AS (SELECT c.file_id, c.sheet, c.col_no, f.branch_id, lower(c.value) AS header,
                 regexp_extract(lower(c.value), '^\pL+') AS word
          FROM district_cells c JOIN files f USING (file_id) WHERE c.row_no = 2 AND c.value IS NOT NULL)
SELECT h.file_id, h.sheet, h.col_no, h.branch_id, h.header, min(l.leader) AS leader,
       min(l.leader) || substr(h.header, length(h.word) + 1) AS repaired
FROM heads h JOIN listed l ON l.branch_id = h.branch_id AND damerau_levenshtein(h.word, lower(l.leader)) = 1
WHERE h.word <> '' AND h.header NOT IN ('sku', 'flavor', 'type')
  AND NOT EXISTS (SELECT 1 FROM listed o WHERE o.branch_id = h.branch_id AND starts_with(h.header, lower(o.leader)))
GROUP BY h.file_id, h.sheet, h.col_no, h.branch_id, h.header, h.word HAVING count(*) = 1"""


def _of_district(parts: str) -> str:
    """Statement parts over the usual tables, applied to the district's with repaired headers."""
    return (parts.replace("form_cells", "fixed_cells").replace("form_files", "district_files")
            .replace("FROM leaders", "FROM district_leaders"))


QUANTITY_SLIPS = _with(f"repairs AS ({LEADER_HEADER_REPAIR})", """
fixed_cells AS (SELECT c.* REPLACE (coalesce(r.repaired, c.value) AS value) FROM district_cells c
                LEFT JOIN repairs r ON c.row_no = 2 AND r.file_id = c.file_id AND r.sheet = c.sheet
                     AND r.col_no = c.col_no)""", _of_district(CURRENT_FILES), _of_district(HEADERS), """
amounts AS (
  SELECT DISTINCT k.file_id, k.sheet, k.row_no, c.col_no, k.branch_id, k.week, k.alloc_round, k.sku, o.name,
         """ + lenient("c.value") + """ AS amount
  FROM kept k
  JOIN fixed_cells c ON c.file_id = k.file_id AND c.sheet = k.sheet AND c.row_no = k.row_no
  JOIN own o ON o.file_id = c.file_id AND o.sheet = c.sheet AND o.col_no = c.col_no),
usual AS (
  SELECT *, count(*) OVER series AS n, median(CAST(amount AS DOUBLE)) OVER series AS usual
  FROM amounts WHERE amount > 0 WINDOW series AS (PARTITION BY branch_id, alloc_round, sheet, sku, name)),
expected AS (
  SELECT *, usual * median(amount / usual) OVER (PARTITION BY branch_id, alloc_round, sheet, sku, week) AS expected
  FROM usual)""") + """
SELECT file_id, sheet, row_no, col_no, branch_id, week, alloc_round, sku, name, amount, expected,
       CASE WHEN amount > expected THEN 'high' ELSE 'low' END AS slip
FROM expected WHERE n >= 5 AND (amount > expected * sqrt(10) OR amount < expected / sqrt(10))"""

RETURNS_TO_SALES = """
WITH lines AS (SELECT DISTINCT order_no, line_no, branch_id, week, order_ts, customer, sku, quantity, sales_person
               FROM district_sales)
SELECT r.order_no, r.line_no, r.branch_id, r.week, r.quantity, s.order_no AS sale_order_no,
       s.line_no AS sale_line_no, s.week AS sale_week, s.sales_person AS sale_person,
       date_diff('second', s.order_ts, r.order_ts) // 86400 AS days
FROM lines r LEFT JOIN lines s ON s.quantity > 0 AND s.branch_id = r.branch_id AND s.customer = r.customer
     AND s.sku = r.sku AND s.order_ts < r.order_ts
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.order_no, r.line_no
                           ORDER BY s.order_ts DESC, s.order_no DESC, s.line_no DESC) = 1"""


BY_QUERY = {
    "allocation_balance": ALLOCATION_BALANCE,
    "cartons_sold": CARTONS_SOLD,
    "team_lookup": TEAM_LOOKUP,
    "roster_dedupe": ROSTER_DEDUPE,
    "additional_by_sku": ADDITIONAL_BY_SKU,
    "allocation_long": ALLOCATION_LONG,
    "leader_columns": LEADER_COLUMNS,
    "form_version_select": FORM_VERSION_SELECT,
    "sheet_pairing": SHEET_PAIRING,
    "pack_size": PACK_SIZE,
    "lenient_number": LENIENT_NUMBER,
    "header_dedupe": HEADER_DEDUPE,
    "late_sales_lines": LATE_SALES_LINES,
    "sales_dedupe": SALES_DEDUPE,
    "negative_balance_alerts": NEGATIVE_BALANCE_ALERTS,
    "leader_week_summary": LEADER_WEEK_SUMMARY,
    "sheet_week_summary": SHEET_WEEK_SUMMARY,
    "side_by_side": SIDE_BY_SIDE,
    "sell_through": SELL_THROUGH,
    "balance_running_total": BALANCE_RUNNING_TOTAL,
    "oversold_top_skus": OVERSOLD_TOP_SKUS,
    "allocation_week_change": ALLOCATION_WEEK_CHANGE,
    "box_to_carton": BOX_TO_CARTON,
    "unit_normalize": UNIT_NORMALIZE,
    "warehouse_filter": WAREHOUSE_FILTER,
    "late_forms": LATE_FORMS,
    "distinct_skus": DISTINCT_SKUS,
    "unattributed_sales": UNATTRIBUTED_SALES,
    "sku_prefix_filter": SKU_PREFIX_FILTER,
    "row_sum": ROW_SUM,
    "sku_window_total": SKU_WINDOW_TOTAL,
    "rounds_outer_join": ROUNDS_OUTER_JOIN,
    "sheet_range": SHEET_RANGE,
    "sheet_diff": SHEET_DIFF,
    "header_lowercase": HEADER_LOWERCASE,
    "column_diff": COLUMN_DIFF,
    "schema_align": SCHEMA_ALIGN,
    "column_order": COLUMN_ORDER,
    "template_complete": TEMPLATE_COMPLETE,
    "missing_rounds": MISSING_ROUNDS,
    "unmatched_sales_skus": UNMATCHED_SALES_SKUS,
    "sku_on_many_sheets": SKU_ON_MANY_SHEETS,
    "roster_conflicts": ROSTER_CONFLICTS,
    "sold_reconciliation": SOLD_RECONCILIATION,
    "report_labels": REPORT_LABELS,
    "form_validation": FORM_VALIDATION,
    "form_revision_diff": FORM_REVISION_DIFF,
    "sales_quarantine": SALES_QUARANTINE,
    "salesperson_alias_groups": SALESPERSON_ALIAS_GROUPS,
    "balance_version_delta": BALANCE_VERSION_DELTA,
    "leader_header_repair": LEADER_HEADER_REPAIR,
    "quantity_slips": QUANTITY_SLIPS,
    "returns_to_sales": RETURNS_TO_SALES,
}
