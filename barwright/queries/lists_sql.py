"""DuckDB SQL for the member-list queries.

These queries parse HTML with regular expressions. This handles typical member lists, but not
nested tables or rare named entities, which are covered by the HTML parser's own tests.
"""

from barwright.queries.common_sql import DAILY_CTES, build_cte_query, utc_date
from barwright.schemas import COMPANY_COLUMNS

_TAG_ATTRIBUTES_PATTERN = """(?:[^>"'']|"[^"]*"|''[^'']*'')*>"""
_HTML_ENTITIES = (
    "MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '\"', 'nbsp': ' ', 'eacute': 'é'}"
)
_NAMED_CELLS = ", ".join(
    f"first(cell_text ORDER BY column_no) FILTER (WHERE lower(column_name) = '{name}') AS {name}"
    for name in ("ticker", *COMPANY_COLUMNS)
)

PAGE_CTES = rf"""
first_tables AS (
    SELECT page_id,
           regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                          '(?is)<table\b{_TAG_ATTRIBUTES_PATTERN}(.*?)(?:</table|$)', 1) AS markup
    FROM constituent_pages),
table_rows AS (
    SELECT page_id, unnest(pieces) AS markup, generate_subscripts(pieces, 1) - 1 AS row_no
    FROM (SELECT page_id, regexp_split_to_array(markup, '(?i)<tr\b{_TAG_ATTRIBUTES_PATTERN}')[2:] AS pieces
          FROM first_tables)),
cell_markup AS (
    SELECT page_id, row_no, unnest(pieces) AS markup, generate_subscripts(pieces, 1) AS column_no
    FROM (SELECT page_id, row_no,
                 regexp_split_to_array(markup, '(?i)<t[dh]\b{_TAG_ATTRIBUTES_PATTERN}')[2:] AS pieces
          FROM table_rows)),
cell_texts AS (
    SELECT page_id, row_no, column_no,
           nullif(trim(regexp_replace(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(markup, '</?[A-Za-z]{_TAG_ATTRIBUTES_PATTERN}', '', 'g'),
                                  '&#?\w+;|[^&]+|&'),
               lambda t: CASE WHEN t LIKE '&#x%' THEN chr(CAST('0' || t[3:-2] AS INTEGER))
                              WHEN t LIKE '&#%' THEN chr(CAST(t[3:-2] AS INTEGER))
                              WHEN t LIKE '&%;' THEN ({_HTML_ENTITIES})[t[2:-2]]
                              ELSE t END), ''), '[\s\x{{a0}}]+', ' ', 'g')), '') AS text
    FROM cell_markup),
cells AS (
    SELECT r.page_id, CAST(r.row_no AS INTEGER) AS row_no,
           CAST(h.column_no AS INTEGER) AS column_no, h.text AS header,
           if(h.text = 'Symbol', 'Ticker', translate(h.text, '- ', '__')) AS column_name,
           c.text AS cell_text
    FROM table_rows r
    JOIN cell_texts h ON h.page_id = r.page_id AND h.row_no = 0
    LEFT JOIN cell_texts c
           ON c.page_id = r.page_id AND c.row_no = r.row_no AND c.column_no = h.column_no
    WHERE r.row_no > 0),
named_rows AS (
    SELECT page_id, row_no, {_NAMED_CELLS}
    FROM cells GROUP BY page_id, row_no),
members AS (
    SELECT list_name, fetched_at, named_rows.*
    FROM named_rows JOIN constituent_pages USING (page_id)
    WHERE http_status = 200 AND ticker IS NOT NULL),
usable AS (
    SELECT *, row_number() OVER downloads AS page_no, lead(fetched_at) OVER downloads AS next_at
    FROM (SELECT DISTINCT list_name, fetched_at, page_id FROM members)
    WINDOW downloads AS (PARTITION BY list_name ORDER BY fetched_at, page_id)),
companies AS (
    SELECT ticker, security, gics_sector, gics_sub_industry, company_code, founded
    FROM members WHERE page_id IN (SELECT page_id FROM usable WHERE next_at IS NULL)
    QUALIFY row_number() OVER (PARTITION BY ticker
                               ORDER BY fetched_at DESC, page_id DESC, row_no) = 1)"""

HTML_TABLE_CELLS = build_cte_query(PAGE_CTES, "SELECT * FROM cells")

TICKER_CHANGES = build_cte_query(
    PAGE_CTES,
    DAILY_CTES,
    """SELECT coalesce(o.ticker, n.ticker) AS ticker,
              CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed'
                   ELSE 'changed' END AS change_type,
              o.security AS old_security, n.security AS new_security,
              o.gics_sector AS old_sector, n.gics_sector AS new_sector
       FROM profiles o FULL JOIN companies n ON o.ticker = n.ticker
       WHERE o.ticker IS NULL OR n.ticker IS NULL OR o.security IS DISTINCT FROM n.security
          OR o.gics_sector IS DISTINCT FROM n.gics_sector""",
)

CONSTITUENT_HISTORY = build_cte_query(
    PAGE_CTES,
    """appearances AS (
        SELECT page_id, ticker, first(gics_sector ORDER BY row_no) AS gics_sector
        FROM members GROUP BY page_id, ticker)""",
    """runs AS (
        SELECT *, page_no - row_number() OVER (PARTITION BY list_name, ticker, gics_sector
                                               ORDER BY page_no) AS run
        FROM appearances JOIN usable USING (page_id))""",
    """SELECT list_name, ticker, arg_min(page_id, page_no) AS from_page_id, gics_sector,
              min(fetched_at) AS valid_from, last(next_at ORDER BY page_no) AS valid_to
       FROM runs GROUP BY list_name, ticker, gics_sector, run""",
)

POINT_IN_TIME_LIST_RETURNS = build_cte_query(
    PAGE_CTES,
    DAILY_CTES,
    f"""in_force AS (
        SELECT list_name, date, arg_max(page_id, page_no) AS page_id
        FROM usable JOIN (SELECT DISTINCT date FROM known) ON {utc_date("fetched_at")} < date
        GROUP BY list_name, date)""",
    """SELECT list_name, date, count(*) AS member_count, avg(daily_return) AS mean_return
       FROM in_force JOIN (SELECT DISTINCT page_id, ticker FROM members) USING (page_id)
       JOIN known USING (ticker, date) GROUP BY list_name, date""",
)

TICKER_LINEAGE = build_cte_query(
    PAGE_CTES,
    "codes AS (SELECT DISTINCT ticker, company_code FROM members)",
    """reach(ticker, other) AS (
        SELECT ticker, ticker FROM codes
        UNION
        SELECT reach.ticker, b.ticker
        FROM reach JOIN codes a ON a.ticker = reach.other JOIN codes b USING (company_code))""",
    """SELECT * FROM (SELECT ticker, min(other) AS family, count(*) AS family_size
                      FROM reach GROUP BY ticker)
       JOIN (SELECT ticker, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
             FROM members GROUP BY ticker) USING (ticker)""",
)

COMPANY_ATTRIBUTES = build_cte_query(
    PAGE_CTES,
    """source_rows AS (
        SELECT ticker, page_id, row_no
        FROM members WHERE page_id IN (SELECT page_id FROM usable WHERE next_at IS NULL)
        QUALIFY row_number() OVER (PARTITION BY ticker
                                   ORDER BY fetched_at DESC, page_id DESC, row_no) = 1)""",
    """texts AS (
        SELECT ticker, lower(column_name) AS attribute,
               first(cell_text ORDER BY column_no) AS attribute_value
        FROM source_rows JOIN cells USING (page_id, row_no)
        WHERE attribute NOT IN ('ticker', 'updated') GROUP BY ALL)""",
    """SELECT * FROM (SELECT ticker, unnest((SELECT list(DISTINCT attribute) FROM texts)) attribute
                      FROM source_rows)
       LEFT JOIN texts USING (ticker, attribute)""",
)
