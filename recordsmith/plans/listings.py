"""Property listings: from a table of fetched web pages to a typed listing table.

Input is one row per HTTP fetch: ``url``, ``status``, ``html``, ``fetched_at``.
A page's current state is its latest fetch (greatest ``fetched_at``, ties to
the greater HTML in byte order); it is usable when that fetch answered 200
with a body. Listing pages are those whose URL path starts with
``/propiedades/`` and ends with ``.html``; search pages link to them.

Each page is parsed once (``functions.html.page_parts``); everything else,
payload decoding, price and feature parsing, joins and summaries, is built-in
Spark expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions.html import page_parts
from recordsmith.session import cut_lineage, workspace_dir
from recordsmith.sources.delimited import read_delimited, write_delimited
from recordsmith.sources.tables import publish_table, read_table, tables_root

LISTING_PATH_PREFIX = "/propiedades/"
# Links that point at a listing page (relative to the site).
LISTING_HREF_PATTERN = r"^/propiedades.*\.html$"

# Payload key -> output column.
PAYLOAD_FIELDS = [("tipoDePropiedad", "type"), ("ciudad", "delegacion"), ("barrio", "neighborhood")]
TRANSACTION_KEY = "tipoDeOperacion"
TRANSACTION_LABELS = [("Alquiler", "Rent"), ("Venta", "Sale")]
# (payload key, currency word, output column)
PRICE_FIELDS = [
    ("precioVenta", "MN", "sale_price_pesos"),
    ("precioVenta", "U$D", "sale_price_dollars"),
    ("precioAlquiler", "MN", "rent_price_pesos"),
    ("precioAlquiler", "U$D", "rent_price_dollars"),
]

# Feature keywords in the order they are tried (case-sensitive) and the field each fills.
FEATURE_RULES = [
    ("total", "surface_total"),
    ("construída", "surface_built"),
    ("Recámaras", "rooms"),
    ("Baños", "bathrooms"),
    ("Medio", "half_bathrooms"),
    ("Estacionamientos", "parking_lots"),
    ("Antigüedad", "building_age"),
    ("MantenimientoMN", "maintenance_cost"),
]
NEW_BUILDING_TEXT = "A estrenar"

# The 18 listing fields, in output order.
LISTING_LAYOUT = [
    ("type", "string"), ("delegacion", "string"), ("neighborhood", "string"),
    ("rent_price_pesos", "bigint"), ("rent_price_dollars", "bigint"),
    ("maintenance_cost", "bigint"), ("rooms", "int"), ("surface_total", "int"),
    ("surface_built", "int"), ("sale_price_pesos", "bigint"), ("sale_price_dollars", "bigint"),
    ("bathrooms", "int"), ("transaction_type", "string"), ("location_address", "string"),
    ("half_bathrooms", "int"), ("parking_lots", "int"), ("building_age", "int"),
    ("description", "string"),
]
LISTING_COLUMNS = [name for name, _ in LISTING_LAYOUT]
LISTING_SCHEMA = ", ".join(f"{n} {t}" for n, t in LISTING_LAYOUT)


# --- URLs ------------------------------------------------------------------------------

_ORIGIN_RE = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
_PATH_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def url_origin(url: Column) -> Column:
    """Scheme and host (with port, if any) of an absolute URL."""
    return F.regexp_extract(url, _ORIGIN_RE, 1)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH_RE, 1)


def is_listing_url(url: Column) -> Column:
    path = url_path(url)
    return path.startswith(LISTING_PATH_PREFIX) & path.endswith(".html")


# --- fetches ---------------------------------------------------------------------------

def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL (ties: greater HTML in byte order, NULL smallest).

    An aggregation, combined map-side, so a URL fetched very often costs no
    more than any other. One struct is both the ordering and the value, so
    each buffer holds one copy of the HTML, and a full tie goes to the greater
    status, whatever the order rows arrive in.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html", "status")).alias("t"))
    return latest.select("url", "t.status", "t.html", "t.fetched_at")


def ok_pages(pages: DataFrame) -> DataFrame:
    """URLs whose latest fetch answered 200 with a body, with that fetch."""
    return latest_fetches(pages).filter((F.col("status") == 200) & F.col("html").isNotNull())


def listing_pages(pages: DataFrame) -> DataFrame:
    ok = ok_pages(pages)
    return ok.filter(is_listing_url(F.col("url")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``url`` and the parsed parts ``p`` of each page (one HTML walk per page)."""
    return pages.select("url", page_parts(F.col("html")).alias("p"))


# --- field expressions over parsed parts -------------------------------------------------

def payload_map(p: Column) -> Column:
    return F.from_json(p.getField("payload"), "map<string,string>")


def payload_field_columns(payload: Column) -> dict[str, Column]:
    """Type, borough, neighbourhood and transaction type from a payload map."""
    cols = {name: F.try_element_at(payload, F.lit(key)) for key, name in PAYLOAD_FIELDS}
    op = F.try_element_at(payload, F.lit(TRANSACTION_KEY))
    label = None
    for value, text in TRANSACTION_LABELS:
        label = F.when(op == value, text) if label is None else label.when(op == value, text)
    cols["transaction_type"] = label
    return cols


def _words(text: Column) -> Column:
    return F.split(F.trim(text), " +")


def price_columns(payload: Column) -> dict[str, Column]:
    """Four integer prices: first word the currency, second the amount without commas."""
    out = {}
    for key, currency, name in PRICE_FIELDS:
        words = _words(F.try_element_at(payload, F.lit(key)))
        amount = F.regexp_replace(F.try_element_at(words, F.lit(2)), ",", "")
        out[name] = F.when(F.try_element_at(words, F.lit(1)) == currency, amount.try_cast("bigint"))
    return out


def _feature_value(item: Column, compat: bool = False) -> Column:
    """Field index (1-based, in rule order) and value of one feature line.

    ``compat`` reads numbers the legacy way: the first run of digits,
    so "1,200" gives 1, and a numeric building age gives NULL (only
    "A estrenar", which gives 0, is read).
    """
    code = None
    for i, (keyword, _) in enumerate(FEATURE_RULES, start=1):
        cond = item.contains(keyword)
        code = F.when(cond, F.lit(i)) if code is None else code.when(cond, F.lit(i))
    # first number starting a word; commas separate thousands
    digits = r"\b([0-9]+)" if compat else r"\b([0-9]+(?:,[0-9]{3})*)"
    number = F.regexp_replace(F.regexp_extract(item, digits, 1), ",", "").try_cast("bigint")
    age_index = LISTING_RULE_INDEX["building_age"]
    fee_index = LISTING_RULE_INDEX["maintenance_cost"]
    fee = F.regexp_replace(F.try_element_at(_words(item), F.lit(2)), ",", "").try_cast("bigint")
    new_building = F.when(item.contains(NEW_BUILDING_TEXT), F.lit(0).cast("bigint"))
    age = new_building if compat else F.coalesce(number, new_building)
    value = F.when(code == fee_index, fee).when(code == age_index, age).otherwise(number)
    return F.struct(code.alias("k"), value.alias("v"))


LISTING_RULE_INDEX = {name: i for i, (_, name) in enumerate(FEATURE_RULES, start=1)}


def _is_field(index: int):
    # A one-argument function: Spark passes the element index to two-argument ones.
    return lambda c: c["k"] == index


def feature_columns(items: Column, compat: bool = False) -> dict[str, Column]:
    """One column per feature field; the last line classified to a field wins."""
    classified = F.transform(
        F.coalesce(items, F.array().cast("array<string>")), lambda item: _feature_value(item, compat)
    )
    out = {}
    for _, name in FEATURE_RULES:
        idx = LISTING_RULE_INDEX[name]
        last = F.try_element_at(F.filter(classified, _is_field(idx)), F.lit(-1))
        dtype = "bigint" if name == "maintenance_cost" else "int"
        out[name] = last["v"].try_cast(dtype)
    return out


def listing_fields(p: Column) -> dict[str, Column]:
    """The 18 listing fields of one parsed listing page, by name."""
    payload = payload_map(p)
    named = {**payload_field_columns(payload), **price_columns(payload),
             **feature_columns(p.getField("items"))}
    named["location_address"] = p.getField("location_address")
    named["description"] = p.getField("description")
    return named


def listing_struct(p: Column) -> Column:
    """The 18 listing fields of one parsed listing page as a struct, in output order."""
    named = listing_fields(p)
    return F.struct(*[named[name].cast(dtype).alias(name) for name, dtype in LISTING_LAYOUT])


def _aliased(cols: dict[str, Column], names: list[str] | None = None) -> list[Column]:
    return [cols[n].alias(n) for n in (names or list(cols))]


# --- jobs over a folder of tables --------------------------------------------------------------

def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetched_pages")


def _parsed_listings(spark: SparkSession, base: str) -> DataFrame:
    return parse_pages(listing_pages(_pages(spark, base)))


def fetched_ok_pages(spark: SparkSession, base: str) -> DataFrame:
    """Latest fetch of each URL, kept when it answered 200 with a body."""
    return ok_pages(_pages(spark, base))


def links_of(pages_ok: DataFrame) -> DataFrame:
    return links_in(parse_pages(pages_ok))


def links_in(parsed: DataFrame) -> DataFrame:
    """``url``, ``position`` (from 1) and ``href`` of every link of parsed pages."""
    return parsed.select(
        "url", F.posexplode(F.col("p.links")).alias("pos", "href")
    ).select("url", (F.col("pos") + 1).cast("int").alias("position"), "href")


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Every <a href> of every usable page, in document order (1-based position)."""
    return links_of(ok_pages(_pages(spark, base)))


def listing_links_of(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("href").rlike(LISTING_HREF_PATTERN))
        .select(F.concat(url_origin(F.col("url")), F.col("href")).alias("listing_url"))
        .groupBy("listing_url")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct absolute listing URLs linked from usable pages, with link counts."""
    return listing_links_of(page_links(spark, base))


def coverage_of(pages: DataFrame, linked: DataFrame) -> DataFrame:
    fetched = (
        pages.filter(is_listing_url(F.col("url")))
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.max(F.struct("fetched_at", "status")).alias("_last"),
        )
    )
    joined = linked.select(F.col("listing_url").alias("url"), F.lit(True).alias("_linked")).join(
        fetched, "url", "full_outer"
    )
    return joined.select(
        "url",
        F.coalesce(F.col("_linked"), F.lit(False)).alias("linked"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        F.col("_last.status").alias("last_status"),
    )


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Linked and fetched listing URLs: linked or not, fetch count, latest status."""
    pages = _pages(spark, base)
    return coverage_of(pages, listing_links(spark, base))


def listing_payload(spark: SparkSession, base: str) -> DataFrame:
    """The tracking payload of each listing page as a map (NULL when missing or unreadable)."""
    return _parsed_listings(spark, base).select("url", payload_map(F.col("p")).alias("payload"))


def listing_payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Property type, borough, neighbourhood and transaction type of each listing."""
    cols = payload_field_columns(payload_map(F.col("p")))
    return _parsed_listings(spark, base).select("url", *_aliased(cols))


def listing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Sale and rent prices in pesos and dollars of each listing."""
    return _parsed_listings(spark, base).select("url", *_aliased(price_columns(payload_map(F.col("p")))))


def listing_sections(spark: SparkSession, base: str) -> DataFrame:
    """Feature lines, description and address text of each listing page."""
    return _parsed_listings(spark, base).select(
        "url",
        F.coalesce(F.col("p.items"), F.array().cast("array<string>")).alias("items"),
        F.col("p.description").alias("description"),
        F.col("p.location_address").alias("location_address"),
    )


def listing_features(spark: SparkSession, base: str) -> DataFrame:
    """Surface, rooms, baths, parking, age and fee read from each listing's feature lines."""
    return _parsed_listings(spark, base).select("url", *_aliased(feature_columns(F.col("p.items"))))


def listings_of(pages: DataFrame) -> DataFrame:
    """One row per usable page that some usable page links to as a listing: url + 18 fields.

    Every usable page is parsed once. Its own fields (listing pages only) and
    the listing URLs it links to become rows keyed by URL in one array; one
    aggregation by URL then joins links to pages without a second parse or a
    second scan of the HTML.
    """
    return listings_in(parse_pages(ok_pages(pages)))


def listings_in(parsed: DataFrame) -> DataFrame:
    """``listings_of`` for usable pages that are parsed already."""
    url = F.col("url")
    empty_fields = F.lit(None).cast(f"struct<{', '.join(f'{n}:{t}' for n, t in LISTING_LAYOUT)}>")
    own = F.struct(
        url.alias("key"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("ok"),
        F.when(is_listing_url(url), listing_struct(F.col("p"))).otherwise(empty_fields).alias("f"),
    )
    origin = url_origin(url)
    linked = F.transform(
        F.filter(F.col("p.links"), lambda h: h.rlike(LISTING_HREF_PATTERN)),
        lambda h: F.struct(
            F.concat(origin, h).alias("key"), F.lit(1).cast("bigint").alias("n"),
            F.lit(False).alias("ok"), empty_fields.alias("f"),
        ),
    )
    rows = parsed.select(F.explode(F.concat(F.array(own), linked)).alias("r")).select("r.*")
    per_url = rows.groupBy("key").agg(
        F.sum("n").alias("n_links"), F.max("ok").alias("ok"), F.max("f").alias("f")
    )
    return per_url.filter((F.col("n_links") > 0) & F.col("ok")).select(
        F.col("key").alias("url"), *[F.col(f"f.{c}").alias(c) for c in LISTING_COLUMNS]
    )


def export_listings(listings: DataFrame, path: str) -> None:
    """Write the 18 listing fields, header first, as comma-delimited text."""
    write_delimited(listings, path, columns=LISTING_COLUMNS, sep=",")


def build_listings(spark: SparkSession, base: str) -> DataFrame:
    """The whole scraping job: listing rows, a delimited export, and a coverage report.

    The rows are published as a new table version, the export is written from
    that stored version into a fresh folder, and pages linked but never
    fetched, or failed, are published as ``listings_not_fetched``. A rerun writes
    a new version with the same content.
    """
    pages = _pages(spark, base)
    parsed = cut_lineage(parse_pages(ok_pages(pages)))  # for the listings and for the links
    stored = publish_table(listings_in(parsed), "listings")
    export_listings(stored, f"{tables_root(spark)}/exports/listings-{uuid.uuid4().hex}")
    missing = coverage_of(pages, listing_links_of(links_in(parsed))).filter(
        F.col("linked") & (F.col("last_status").isNull() | (F.col("last_status") != 200))
    )
    publish_table(missing, "listings_not_fetched")
    return stored


def listings_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows written as comma-delimited text with header, then read back typed."""
    rows = listings_of(_pages(spark, base))
    path = f"{tables_root(spark)}/exports/listings-{uuid.uuid4().hex}"
    export_listings(rows, path)
    return read_delimited(spark, path, LISTING_SCHEMA, sep=",")


def checks_of(parsed: DataFrame) -> DataFrame:
    p = F.col("p")
    payload = payload_map(p)
    fields = {**payload_field_columns(payload), **price_columns(payload)}
    prices = [fields[name] for _, _, name in PRICE_FIELDS]
    all_null = None
    for c in prices:
        all_null = c.isNull() if all_null is None else all_null & c.isNull()
    flags = parsed.select(
        "url",
        payload.isNull().alias("no_payload"),
        fields["transaction_type"].isNull().alias("no_transaction"),
        all_null.alias("no_price"),
        (F.coalesce(F.size(F.col("p.items")), F.lit(-1)) <= 0).alias("no_features"),
        F.col("p.description").isNull().alias("no_description"),
        F.col("p.location_address").isNull().alias("no_address"),
    )
    names = ["no_payload", "no_transaction", "no_price", "no_features", "no_description", "no_address"]
    any_flag = None
    for n in names:
        any_flag = F.col(n) if any_flag is None else any_flag | F.col(n)
    return flags.filter(any_flag)


def listing_checks(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages with incomplete extraction and the reasons; stored as a review table."""
    return publish_table(checks_of(_parsed_listings(spark, base)), "listing_review")


def _peso_price() -> Column:
    return F.when(F.col("transaction_type") == "Sale", F.col("sale_price_pesos")).otherwise(
        F.col("rent_price_pesos")
    )


def market_summary(listings: DataFrame) -> DataFrame:
    price = _peso_price()
    return listings.groupBy("delegacion", "type", "transaction_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(price).alias("priced"),
        F.avg(price).alias("mean_price_pesos"),
        F.avg("rooms").alias("mean_rooms"),
    )


def listing_market_summary(spark: SparkSession, base: str) -> DataFrame:
    """Listings, priced listings, mean peso price and mean rooms per borough, type and transaction."""
    return market_summary(listings_of(_pages(spark, base)))


# Relative rank error of the approximate percentiles: 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def price_quantiles(listings: DataFrame) -> DataFrame:
    priced = listings.select("delegacion", "transaction_type", _peso_price().alias("price")).filter(
        F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", [0.5, 0.9], PERCENTILE_ACCURACY)
    return priced.groupBy("delegacion", "transaction_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "delegacion", "transaction_type", "n",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
    )


def listing_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of peso prices per borough and transaction."""
    return price_quantiles(listings_of(_pages(spark, base)))


def price_changes_of(pages: DataFrame) -> DataFrame:
    ok = pages.filter(
        (F.col("status") == 200) & F.col("html").isNotNull() & is_listing_url(F.col("url"))
    )
    ends = ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min(F.struct("fetched_at", "html")).alias("first"),
        F.max(F.struct("fetched_at", "html")).alias("last"),
    ).filter(F.col("fetches") >= 2)

    # Parse both ends once each, in their own projection.
    parsed = ends.select(
        "url", "first", "last",
        page_parts(F.col("first.html")).alias("pf"), page_parts(F.col("last.html")).alias("pl"),
    )

    def side(name: str) -> dict:
        payload = payload_map(F.col(name))
        return {**payload_field_columns(payload), **price_columns(payload)}

    first, last = side("pf"), side("pl")
    compared = ["sale_price_pesos", "sale_price_dollars", "rent_price_pesos", "rent_price_dollars",
                "transaction_type"]
    same = None
    for c in compared:
        eq = first[c].eqNullSafe(last[c])
        same = eq if same is None else same & eq
    return parsed.select(
        "url",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        first["sale_price_pesos"].alias("first_sale_pesos"),
        last["sale_price_pesos"].alias("last_sale_pesos"),
        first["rent_price_pesos"].alias("first_rent_pesos"),
        last["rent_price_pesos"].alias("last_rent_pesos"),
        (~same).alias("_changed"),
    ).filter("_changed").drop("_changed")


def listing_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Listings fetched at least twice whose price or transaction changed between first and last."""
    return price_changes_of(_pages(spark, base))


# --- search index pages ------------------------------------------------------------------

# URL words of the site's search pages: building type and transaction type as
# the site spells them ("appartment" is accepted as a misspelling of apartment).
BUILDING_SLUGS = {"house": "casas", "apartment": "departamentos", "appartment": "departamentos"}
TRANSACTION_SLUGS = {"rent": "renta", "sale": "venta"}
SEARCH_REGION = "distrito-federal"
# An index page: origin, building word, transaction word, optional page number.
INDEX_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)/(casas|departamentos)-en-(renta|venta)-en-"
    + SEARCH_REGION + r"(?:-pagina-([0-9]+))?\.html$"
)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[F.lower(key)]


def search_urls(searches: DataFrame, base: Column | str) -> DataFrame:
    """Adds ``search_prefix``: ``{base}/{building}-en-{transaction}-en-distrito-federal``.

    ``searches`` has ``building_type`` (house or apartment) and
    ``transaction_type`` (rent or sale), case-insensitive; an unknown type gives
    a NULL prefix.
    """
    base_col = F.col(base) if isinstance(base, str) else base
    return searches.withColumn(
        "search_prefix",
        F.concat(
            F.regexp_replace(base_col, "/+$", ""), F.lit("/"),
            _lookup(BUILDING_SLUGS, F.col("building_type")), F.lit("-en-"),
            _lookup(TRANSACTION_SLUGS, F.col("transaction_type")), F.lit(f"-en-{SEARCH_REGION}"),
        ),
    )


def paginate_urls(searches: DataFrame, n_pages: Column | int) -> DataFrame:
    """One row per page 1..n of each search: ``page`` and ``url``.

    Page 1 is ``{prefix}.html``; page n is ``{prefix}-pagina-{n}.html``.
    """
    n = F.lit(n_pages) if isinstance(n_pages, int) else n_pages
    paged = searches.withColumn("page", F.explode(F.sequence(F.lit(1), n)))
    prefix = F.col("search_prefix")
    return paged.withColumn(
        "url",
        F.when(F.col("page") == 1, F.concat(prefix, F.lit(".html"))).otherwise(
            F.concat(prefix, F.lit("-pagina-"), F.col("page").cast("string"), F.lit(".html"))
        ),
    )


def search_pages_of(pages: DataFrame) -> DataFrame:
    """Every index page that URLs or links show, with its fetches and latest status.

    Pages are those of fetched index URLs and of index links on usable pages, so
    a linked page that was never fetched shows up with no fetch.
    ``missing_before`` counts the pages between this one and the one before it
    that nothing leads to.
    """
    links = links_of(ok_pages(pages))
    absolute = F.when(F.col("href").startswith("/"), F.concat(url_origin(F.col("url")), F.col("href")))
    seen = pages.select("url").unionByName(
        links.select(F.coalesce(absolute, F.col("href")).alias("url"))
    )
    number = F.regexp_extract("url", INDEX_URL_PATTERN, 4)
    parts = seen.select(
        F.regexp_extract("url", INDEX_URL_PATTERN, 1).alias("origin"),
        F.regexp_extract("url", INDEX_URL_PATTERN, 2).alias("building_slug"),
        F.regexp_extract("url", INDEX_URL_PATTERN, 3).alias("transaction_slug"),
        F.when(number == "", 1).otherwise(number.try_cast("bigint")).alias("page"),
        "url",
    ).filter((F.col("origin") != "") & F.col("page").isNotNull()).distinct()
    building_of = {"casas": "house", "departamentos": "apartment"}
    transaction_of = {v: k for k, v in TRANSACTION_SLUGS.items()}
    in_search = Window.partitionBy("origin", "building_slug", "transaction_slug").orderBy("page", "url")
    before = F.coalesce(F.lag("page").over(in_search), F.lit(0))
    fetched = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.struct("fetched_at", "status")).alias("_last"),
    )
    counted = parts.withColumn("missing_before", F.greatest(F.col("page") - before - 1, F.lit(0)))
    return counted.join(fetched, "url", "left").select(
        "url", _lookup(building_of, F.col("building_slug")).alias("building_type"),
        _lookup(transaction_of, F.col("transaction_slug")).alias("transaction_type"), "page",
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        F.col("_last.status").alias("last_status"), "missing_before",
    )


def search_page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each search index page known from URLs or links, fetched or not, with the gap before it."""
    return search_pages_of(_pages(spark, base))


# --- listings of each search ---------------------------------------------------------------

SEARCHES = [(building, transaction) for building in ("house", "appartment") for transaction in ("rent", "sale")]
RESULT_PAGE_PATTERN = r"^(.*?)(?:-pagina-([0-9]+))?\.html\z"  # prefix of the search, number from the second page on


def _search_prefixes(spark: SparkSession) -> DataFrame:
    """The searches with the path that their result pages start with."""
    searches = spark.createDataFrame(SEARCHES, "building_type string, transaction_type string")
    return search_urls(searches, F.lit("")).withColumnRenamed("transaction_type", "search_transaction")


def followed_searches(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The listings that each search leads to, and its result pages that could not be followed.

    Listings: ``building_type``, ``search_transaction``, ``url`` and the 18
    listing fields, a row for each search and listing however often it is
    linked. Missing result pages: ``url`` and ``page`` of those up to the last
    known page of a search whose latest fetch is not usable, or that were never
    fetched. Every usable page is parsed once.
    """
    url = F.col("url")
    origin = url_origin(url)
    linked = F.transform(F.filter("p.links", lambda h: h.rlike(LISTING_HREF_PATTERN)), lambda h: F.concat(origin, h))
    path = url_path(url)
    facts = cut_lineage(parse_pages(ok_pages(pages)).select(
        "url", F.regexp_extract(path, RESULT_PAGE_PATTERN, 1).alias("search_prefix"),
        F.regexp_extract(path, RESULT_PAGE_PATTERN, 2).alias("number"), F.array_distinct(linked).alias("linked"),
        F.when(is_listing_url(url), listing_struct(F.col("p"))).alias("fields"),
    ))
    prefixes = _search_prefixes(pages.sparkSession)
    results = facts.join(F.broadcast(prefixes), "search_prefix")  # a row for each of the four searches
    leads = results.select("building_type", "search_transaction", F.explode("linked").alias("url")).distinct()
    listings = leads.join(facts.select("url", "fields"), "url").select(
        "building_type", "search_transaction", "url", *[F.col(f"fields.{c}").alias(c) for c in LISTING_COLUMNS])

    number = F.coalesce(F.col("number").try_cast("int"), F.lit(1))
    last_pages = results.groupBy(origin.alias("origin"), "building_type", F.col("search_transaction").alias("transaction_type")).agg(F.max(number).alias("last"))
    expected = paginate_urls(search_urls(last_pages, "origin"), F.greatest("last", F.lit(1)))
    return listings, expected.join(facts, "url", "left_anti").select("building_type", "transaction_type", "page", "url")


def export_searches(listings: DataFrame, folder: str) -> None:
    """Write the listings of each search as one delimited file, header first, into a folder of its own.

    A search without listings gets the header alone.
    """
    for building, transaction in SEARCHES:
        own = listings.filter((F.col("building_type") == building) & (F.col("search_transaction") == transaction))
        export_listings(own.coalesce(1), f"{folder}/{building}-{transaction}")


def listings_per_search(spark: SparkSession, base: str) -> DataFrame:
    """Follow each search to its listings and write them as one file per search.

    Files are written to a new folder ``exports/searches-...`` of the workspace,
    and the result pages still to be fetched beside them as ``not-followed``.
    """
    listings, missing = followed_searches(_pages(spark, base))
    listings = cut_lineage(listings)
    folder = f"{workspace_dir(spark)}/exports/searches-{uuid.uuid4().hex}"
    export_searches(listings, folder)
    write_delimited(missing, f"{folder}/not-followed")
    return listings
