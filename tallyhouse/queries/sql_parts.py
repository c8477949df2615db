"""DuckDB expressions and CTEs shared by the queries' SQL statements.

They reimplement the parsing rules for raw values independently of the Spark code.
"""

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def missing(field: str) -> str:
    """Return SQL that checks whether a CSV field is NULL, empty or a null marker."""
    return f"coalesce({field}, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"


def parse_number(expr: str, sql_type: str = "DECIMAL(18,4)") -> str:
    """Return SQL that parses ``expr`` as a number, using the monetary decimal type by default."""
    validated_expr = f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN trim({expr}) END"
    return f"try_cast({validated_expr} AS {sql_type})"


def parse_truncated_integer(expr: str, sql_type: str) -> str:
    """Return SQL that parses ``expr`` as a number and truncates it toward zero."""
    return f"try_cast(trunc({parse_number(expr, 'DECIMAL(38,18)')}) AS {sql_type})"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp in US or ISO format."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
        THEN try_strptime({expr}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(
            {expr}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?)?')
        THEN try_cast({expr} AS TIMESTAMP) END"""


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds ``amount`` to two decimal places using half-even rounding."""
    return f"""CAST(CASE WHEN abs({amount}) % 0.02 = 0.005 THEN trunc({amount}, 2)
        ELSE round({amount}::DECIMAL(38,4), 2) END AS DECIMAL(38,2))"""


def format_dollars(amount: str) -> str:
    """Return SQL that formats ``amount`` as dollars, without thousands separators."""
    return f"'$' || {round_to_cents(amount)}"


def parse_strict_json(expr: str) -> str:
    """Return SQL that parses ``expr`` as strict JSON, yielding NULL if it is invalid.

    DuckDB would otherwise accept NaN, trailing commas and duplicate keys.
    """
    without_strings = rf"""regexp_replace({expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN NOT json_valid({expr}) THEN NULL
        WHEN regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN NULL
        WHEN list_bool_or(list_transform(
            [{expr}::JSON] || json_extract({expr}, '$..*'),
            lambda value: len(json_keys(value)) > list_unique(json_keys(value)))) THEN NULL
        ELSE {expr}::JSON END"""


def _extract_if_json_type(value: str, *json_types: str) -> str:
    quoted_types = ", ".join(f"'{name}'" for name in json_types)
    return f"CASE WHEN json_type({value}) IN ({quoted_types}) THEN {value} ->> '$' END"


def _extract_typed_field(parent: str, field: str, sql_type: str) -> str:
    integer_types = ("BIGINT", "UBIGINT")
    allowed_types = {
        "VARCHAR": ("VARCHAR",),
        "DECIMAL(18,4)": (*integer_types, "DOUBLE"),
    }
    expr = _extract_if_json_type(
        f"({parent} -> '$.{field}')", *allowed_types.get(sql_type, integer_types)
    )
    return f"try_cast({expr} AS {sql_type})"


LINE_VALUE = f"{parse_truncated_integer('quantity', 'INT')} * {parse_number('unit_price')}::DECIMAL(28,4)"

USABLE_LINES = f"""usable_lines AS (
    SELECT * FROM (
        SELECT line_seq, invoice_no,
            {parse_truncated_integer("customer_id", "BIGINT")} AS customer_id,
            {parse_truncated_integer("quantity", "INT")} AS quantity,
            {parse_number("unit_price")} AS unit_price,
            {LINE_VALUE} AS line_total,
            if({missing("stock_code")}, '', stock_code) AS stock_code,
            if({missing("description")}, '', description) AS description,
            if({missing("invoice_date")}, '', invoice_date) AS invoice_date,
            if({missing("country")}, '', country) AS country
        FROM csv_lines WHERE NOT {missing("invoice_no")})
    WHERE customer_id IS NOT NULL AND line_total IS NOT NULL)"""

NESTED_INVOICES = f"""{USABLE_LINES},
nested_invoices AS (
    SELECT invoice_no, min(line_seq) AS line_seq,
        min_by(customer_id, line_seq) AS customer_id,
        min_by(invoice_date, line_seq) AS invoice_date,
        min_by(country, line_seq) AS country,
        count(*)::INT AS item_count,
        sum(line_total) AS invoice_total,
        greatest(abs(sum(line_total)), max(abs(line_total))) < 100000000000000 AS fits
    FROM usable_lines GROUP BY invoice_no)"""

DECODED_MESSAGES = f"""message_objects AS (
    SELECT * EXCLUDE (text, parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
    FROM (SELECT *, {parse_strict_json("text")} AS parsed
          FROM (SELECT *, try(decode(message_value)) AS text FROM invoice_messages))),
decoded_messages AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, log_partition, log_offset) AS log_rank,
        {_extract_typed_field("doc", "InvoiceNo", "VARCHAR")} AS invoice_no,
        {_extract_typed_field("doc", "CustomerID", "BIGINT")} AS customer_id,
        {parse_timestamp(_extract_typed_field("doc", "InvoiceDate", "VARCHAR"))} AS invoice_date,
        {_extract_typed_field("doc", "Country", "VARCHAR")} AS country,
        {_extract_typed_field("doc", "InvoiceTotal", "DECIMAL(18,4)")} AS invoice_total,
        {parse_timestamp(_extract_typed_field("doc", "received_at", "VARCHAR"))} AS received_at,
        coalesce(json_array_length(doc, '$.Items'), 0)::INT AS item_count
    FROM message_objects)"""

FIRST_MESSAGES = f"""{DECODED_MESSAGES},
first_messages AS (
    SELECT * FROM decoded_messages WHERE invoice_no IS NOT NULL
    QUALIFY log_rank = min(log_rank) OVER (PARTITION BY invoice_no))"""

MESSAGE_ITEMS = f"""if(json_type(doc, '$.Items') = 'ARRAY', [
    if(json_type(item) = 'OBJECT', struct_pack(
        stock_code := {_extract_typed_field("item", "StockCode", "VARCHAR")},
        description := {_extract_typed_field("item", "Description", "VARCHAR")},
        quantity := {_extract_typed_field("item", "Quantity", "INT")},
        unit_price := {_extract_typed_field("item", "UnitPrice", "DECIMAL(18,4)")},
        total_price := {_extract_typed_field("item", "TotalPrice", "DECIMAL(18,4)")}), NULL)
    FOR item IN json_extract(doc, '$.Items[*]')], NULL)"""

FIRST_MESSAGE_ITEMS = f"""{FIRST_MESSAGES},
first_message_items AS (
    SELECT invoice_no, generate_subscripts(line_items, 1)::INT AS item_pos,
        unnest(line_items, recursive := true)
    FROM (SELECT invoice_no, {MESSAGE_ITEMS} AS line_items FROM first_messages))"""


def build_validation_ctes(source_query: str) -> str:
    """Build the ``faults`` and ``documents`` CTEs from a query that selects ``id`` and ``text``."""
    decimal_expr = parse_number("(value ->> '$')", "DECIMAL(38,18)")
    return f"""parsed AS (SELECT *, {parse_strict_json("text")} AS doc FROM ({source_query})),
objects AS (
    SELECT id, 0 AS item_pos, doc AS object FROM parsed
    UNION ALL
    SELECT id, unnest(range(1, json_array_length(doc, '$.Items')::INT + 1))::INT,
        unnest(json_extract(doc, '$.Items[*]'))
    FROM parsed),
members AS (
    SELECT id, item_pos, field, kind, object -> ('$.' || field) AS value
    FROM objects JOIN (VALUES
        (true, 'InvoiceNo', 'VARCHAR'), (true, 'CustomerID', 'BIGINT'),
        (true, 'InvoiceDate', 'VARCHAR'), (true, 'Country', 'VARCHAR'),
        (true, 'Items', 'ARRAY'), (true, 'InvoiceTotal', 'AMOUNT'),
        (false, 'StockCode', 'VARCHAR'), (false, 'Description', 'VARCHAR'),
        (false, 'Quantity', 'INT'), (false, 'UnitPrice', 'AMOUNT'), (false, 'TotalPrice', 'AMOUNT')
    ) AS required(in_header, field, kind) ON in_header = (item_pos = 0)
    WHERE json_type(object) = 'OBJECT'),
faults AS (
    SELECT id, item_pos, '' AS field, 'malformed' AS problem
    FROM objects WHERE json_type(object) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT id, item_pos, field,
        CASE WHEN value IS NULL THEN 'missing' WHEN json_type(value) = 'NULL' THEN 'null'
            ELSE 'bad_value' END
    FROM members
    WHERE CASE kind
        WHEN 'AMOUNT' THEN {parse_number("(value ->> '$')")} IS NOT NULL
        WHEN 'BIGINT' THEN try_cast({decimal_expr} AS BIGINT) = {decimal_expr}
        WHEN 'INT' THEN try_cast({decimal_expr} AS INT) = {decimal_expr}
        ELSE json_type(value) = kind END IS NOT TRUE),
documents AS (
    SELECT *, valid ->> '$.InvoiceNo' AS invoice_no,
        {parse_number("(valid ->> '$.CustomerID')", "BIGINT")} AS customer_id,
        {parse_timestamp("(valid ->> '$.InvoiceDate')")} AS invoice_date,
        valid ->> '$.Country' AS country,
        json_array_length(valid, '$.Items')::INT AS item_count,
        {parse_number("(valid ->> '$.InvoiceTotal')")} AS invoice_total,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN valid IS NULL THEN 'invalid'
            ELSE 'sent' END AS outcome
    FROM (SELECT *, if(id IN (SELECT id FROM faults), NULL, doc) AS valid FROM parsed))"""


VALIDATED_REQUESTS = build_validation_ctes(
    "SELECT request_id AS id, arrived_at, payload AS text FROM invoice_requests"
)
VALIDATED_FILES = build_validation_ctes(
    """SELECT file_name AS id, modified_at, try(decode(content)) AS text
    FROM invoice_files WHERE file_name LIKE '%.json'"""
)

ITEM_COUNT = "coalesce(len(line_items), 0)::INT"
INVOICE_MONTH = "coalesce(strftime(invoice_date, '%Y-%m'), 'undated')"

INVOICES = f"""invoices AS (
    SELECT *, coalesce(invoice_total, 0) AS total, {ITEM_COUNT} AS item_count,
        coalesce(country, 'Unknown') AS country_name, invoice_date::DATE AS invoice_day,
        {INVOICE_MONTH} AS invoice_month
    FROM stored_invoices)"""

PURCHASES = f"""{INVOICES},
purchases AS (
    SELECT * FROM invoices
    WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL AND total > 0)"""

ITEMS = """items AS (
    SELECT * EXCLUDE (line_items), generate_subscripts(line_items, 1)::INT AS item_pos,
        unnest(line_items, recursive := true)
    FROM stored_invoices)"""

BASKET_PAIRS = f"""{ITEMS},
members AS (
    SELECT DISTINCT invoice_no, stock_code FROM items
    WHERE quantity > 0 AND stock_code IS NOT NULL),
codes AS (SELECT stock_code, count(*) AS baskets FROM members GROUP BY stock_code),
pairs AS (
    SELECT code_a, code_b, pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_baskets
          FROM members a JOIN members b USING (invoice_no)
          WHERE a.stock_code < b.stock_code GROUP BY ALL)
    JOIN codes a ON a.stock_code = code_a JOIN codes b ON b.stock_code = code_b)"""

ATTEMPTS = "attempts AS (SELECT DISTINCT * FROM load_attempts)"
