import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordsmith.functions.html import page_parts_of
from recordsmith.plans import listings, listings_sql
from tests.conftest import assert_same_rows, duck

SITE = "https://www.casas.test"

# Made-up pages for the tests, shaped like fetched listing and search pages.
LISTING_A = """<!DOCTYPE html><html><head>
<script type="text/javascript">dataLayer.push({"tipoDeOperacion":"Venta","precioVenta":"MN 1,250,000"});</script>
<script type="text/javascript">
    dataLayer.push({"tipoDeOperacion":"Alquiler","precioAlquiler":"U$D 2,300","barrio":"Zona:Sur",
    "ciudad":"Coyoac&aacute;n","tipoDePropiedad":"Casa","ciudad":"Tlalpan","idAviso":7});</script>
<script>dataLayer.push({"tipoDeOperacion":"Venta"});</script>
</head><body>
<div class="header"><a href="/">Inicio</a></div>
<div class="card aviso-datos"><ul>
\t<li>1,200m² Superficie total
\t<li>3 Recámaras</li>
\t<li>1 Recámara</li>
\t<li>2 <b>Medios</b> baños</li>
\t<li>Antigüedad: A estrenar</li>
\t<li>MantenimientoMN 4,500</li>
\t<li>4 Recámaras</li>
</ul></div>
<div class="card aviso-datos"><ul><li>9 Baños</li></ul></div>
<div class="span8">Fotos</div><div class="span8"><div>Descripción</div>
\tAmplia casa &amp; jardín, "luminosa"
</div>
<div class="card location"><h3>Ubicación</h3>
\tCalle 5, Tlalpan</div>
</body></html>"""

LISTING_B = """<html><head><script type="text/javascript">var x = 1;</script></head><body>
<div class="card aviso-datos"><ul><li>2 Baños</li><li>Antigüedad: 12 años</li></ul></div>
<div class="span8">only one</div>
</body></html>"""

SEARCH = """<html><body>
<a href="/propiedades/casa-a.html">A</a><a href=" /propiedades/casa-a.html ">A again</a>
<!-- <a href="/propiedades/retirada.html">gone</a> -->
<script type="text/javascript">document.write('<a href="/propiedades/script.html">x</a>');</script>
<a href="/propiedades/casa-b.html?x=1&amp;y=2">B with query</a>
<a href="/propiedades/casa-b.html">B</a>
<a href="https://elsewhere.test/propiedades/c.html">other host</a>
<a href="/propiedades/never.html">never fetched</a>
<a href="/propiedades/failed.html">failed</a>
<a name="anchor">no href</a>
</body></html>"""


def ts(day, hour=0):
    return dt.datetime(2018, 7, day, hour)


def test_page_parts_of_a_listing():
    p = page_parts_of(LISTING_A)
    assert p["links"] == ["/"]
    import json
    payload = json.loads(p["payload"])
    # the last script with the marker wins; a repeated key keeps its last value;
    # colons inside values are kept; numbers stay JSON text; scripts are not entity-decoded
    assert payload == {"tipoDeOperacion": "Alquiler", "precioAlquiler": "U$D 2,300",
                       "barrio": "Zona:Sur", "ciudad": "Tlalpan", "tipoDePropiedad": "Casa",
                       "idAviso": "7"}
    assert p["items"] == ["1,200m² Superficie total", "3 Recámaras", "1 Recámara",
                          "2 Medios baños", "Antigüedad: A estrenar", "MantenimientoMN 4,500",
                          "4 Recámaras"]
    assert p["description"] == 'Amplia casa & jardín, "luminosa"'
    assert p["location_address"] == "Calle 5, Tlalpan"


def test_page_parts_of_a_search_page():
    p = page_parts_of(SEARCH)
    assert p["links"] == [
        "/propiedades/casa-a.html", "/propiedades/casa-a.html", "/propiedades/casa-b.html?x=1&y=2",
        "/propiedades/casa-b.html", "https://elsewhere.test/propiedades/c.html",
        "/propiedades/never.html", "/propiedades/failed.html",
    ]
    assert p["payload"] is None and p["items"] is None
    assert p["description"] is None and p["location_address"] is None


@pytest.fixture(scope="module")
def fetched(spark):
    rows = [
        (f"{SITE}/casas-en-venta.html", 200, SEARCH, ts(1)),
        (f"{SITE}/propiedades/casa-a.html", 200, LISTING_A.replace("U$D 2,300", "U$D 2,000"), ts(2)),
        (f"{SITE}/propiedades/casa-a.html", 200, LISTING_A, ts(5)),
        (f"{SITE}/propiedades/casa-b.html", 200, LISTING_B, ts(3)),
        (f"{SITE}/propiedades/casa-b.html", 500, None, ts(3)),
        (f"{SITE}/propiedades/failed.html", 200, LISTING_B, ts(1)),
        (f"{SITE}/propiedades/failed.html", 404, "gone", ts(4)),
        (f"{SITE}/propiedades/unlinked.html", 200, LISTING_B, ts(4)),
    ]
    return spark.createDataFrame(rows, "url string, status int, html string, fetched_at timestamp")


def test_latest_fetch_rules(fetched):
    ok = {r.url: r for r in listings.ok_pages(fetched).collect()}
    # an older success does not replace a newer failure; NULL html is the smaller tie
    assert set(ok) == {f"{SITE}/casas-en-venta.html", f"{SITE}/propiedades/casa-a.html",
                       f"{SITE}/propiedades/casa-b.html", f"{SITE}/propiedades/unlinked.html"}
    assert ok[f"{SITE}/propiedades/casa-a.html"].fetched_at == ts(5)


def test_listing_rows(fetched):
    rows = {r.url: r for r in listings.listings_of(fetched).collect()}
    assert set(rows) == {f"{SITE}/propiedades/casa-a.html", f"{SITE}/propiedades/casa-b.html"}
    a = rows[f"{SITE}/propiedades/casa-a.html"].asDict()
    assert a["transaction_type"] == "Rent" and a["rent_price_dollars"] == 2300
    assert a["rent_price_pesos"] is None and a["sale_price_pesos"] is None
    assert (a["type"], a["delegacion"], a["neighborhood"]) == ("Casa", "Tlalpan", "Zona:Sur")
    # last item wins per field; singular labels are not rooms; thousands separators read
    assert a["rooms"] == 4 and a["surface_total"] == 1200 and a["half_bathrooms"] == 2
    assert a["building_age"] == 0 and a["maintenance_cost"] == 4500 and a["bathrooms"] is None
    b = rows[f"{SITE}/propiedades/casa-b.html"].asDict()
    assert b["transaction_type"] is None and b["bathrooms"] == 2 and b["building_age"] == 12
    assert b["description"] is None and b["location_address"] is None


def test_links_and_coverage(fetched):
    links = {r.listing_url: r.n_links for r in listings.listing_links_of(
        listings.links_of(listings.ok_pages(fetched))).collect()}
    assert links == {f"{SITE}/propiedades/casa-a.html": 2, f"{SITE}/propiedades/casa-b.html": 1,
                     f"{SITE}/propiedades/never.html": 1, f"{SITE}/propiedades/failed.html": 1}
    cov = {r.url: (r.linked, r.fetches, r.last_status)
           for r in listings.coverage_of(fetched, listings.listing_links_of(
               listings.links_of(listings.ok_pages(fetched)))).collect()}
    assert cov == {
        f"{SITE}/propiedades/casa-a.html": (True, 2, 200),
        f"{SITE}/propiedades/casa-b.html": (True, 2, 500),
        f"{SITE}/propiedades/never.html": (True, 0, None),
        f"{SITE}/propiedades/failed.html": (True, 2, 404),
        f"{SITE}/propiedades/unlinked.html": (False, 1, 200),
    }


def test_price_changes(fetched):
    got = listings.price_changes_of(fetched).collect()
    assert [(r.url, r.first_fetched_at, r.last_fetched_at) for r in got] == [
        (f"{SITE}/propiedades/casa-a.html", ts(2), ts(5))]


def test_checks_flags(spark, fetched):
    parsed = listings.parse_pages(listings.listing_pages(fetched))
    got = {r.url: r.asDict() for r in listings.checks_of(parsed).collect()}
    b = got[f"{SITE}/propiedades/casa-b.html"]
    assert b["no_payload"] and b["no_transaction"] and b["no_price"] and not b["no_features"]
    assert b["no_description"] and b["no_address"]
    assert f"{SITE}/propiedades/casa-a.html" not in got


def test_quantiles_and_summary(spark):
    rows = [(f"u{i}", "Casa", "Tlalpan", "Sale", None if i == 0 else i * 1000, None, i % 4)
            for i in range(0, 201)]
    df = spark.createDataFrame(
        rows, "url string, type string, delegacion string, transaction_type string, "
              "sale_price_pesos bigint, rent_price_pesos bigint, rooms int")
    q = listings.price_quantiles(df).first()
    assert q.n == 200 and abs(q.p50 - 100_000) <= 2_000 and abs(q.p90 - 180_000) <= 2_000
    s = listings.market_summary(df).first()
    assert (s.listings, s.priced) == (201, 200) and s.mean_price_pesos == pytest.approx(100_500)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fetched_ok_pages_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(listings.fetched_ok_pages(spark, base), duck(base), listings_sql.FETCHED_OK_PAGES_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_round_trip(spark, request, which):
    base = request.getfixturevalue(which)
    rows = listings.listings_of(spark.read.parquet(os.path.join(base, "fetched_pages.parquet")))
    back = listings.listings_csv_export(spark, base)
    want = rows.drop("url")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_build_listings_rows_are_linked_ok_pages(spark, request, which):
    base = request.getfixturevalue(which)
    built = listings.build_listings(spark, base)
    links = listings.listing_links(spark, base)
    ok = listings.fetched_ok_pages(spark, base)
    want = links.join(ok, links.listing_url == ok.url, "inner").select("url")
    assert sorted(r.url for r in built.select("url").collect()) == sorted(r.url for r in want.collect())
    assert built.columns == ["url", *listings.LISTING_COLUMNS]
    assert built.filter(F.col("url").isNull()).count() == 0


# --- search index pages ---------------------------------------------------------------------

def test_search_urls_and_pages(spark):
    from recordsmith.plans.listings import paginate_urls, search_urls

    searches = spark.createDataFrame(
        [("House", "rent"), ("appartment", "sale"), ("castle", "rent")],
        "building_type string, transaction_type string",
    )
    got = paginate_urls(search_urls(searches, F.lit("https://site.example/")), 2).collect()
    urls = sorted((r.url or "NULL") for r in got)
    assert urls == sorted([
        "https://site.example/casas-en-renta-en-distrito-federal.html",
        "https://site.example/casas-en-renta-en-distrito-federal-pagina-2.html",
        "https://site.example/departamentos-en-venta-en-distrito-federal.html",
        "https://site.example/departamentos-en-venta-en-distrito-federal-pagina-2.html",
        "NULL", "NULL",
    ])


def test_search_page_coverage_finds_unfetched_next_pages(spark):
    import datetime

    from recordsmith.plans.listings import search_pages_of

    # Made-up pages of an invented site for the test.
    site = "https://demo.example"
    t = datetime.datetime(2018, 7, 1, 12, 0, 0)
    page1 = '<html><body><a href="/casas-en-venta-en-distrito-federal-pagina-2.html">2</a></body></html>'
    page2 = '<html><body><a href="/casas-en-venta-en-distrito-federal-pagina-3.html">3</a></body></html>'
    pages = spark.createDataFrame(
        [
            (f"{site}/casas-en-venta-en-distrito-federal.html", 200, page1, t),
            (f"{site}/casas-en-venta-en-distrito-federal-pagina-2.html", 500, None, t),
            (f"{site}/casas-en-venta-en-distrito-federal-pagina-2.html", 200, page2,
             t + datetime.timedelta(hours=1)),
            (f"{site}/propiedades/x-1.html", 200, "<html></html>", t),
        ],
        "url string, status int, html string, fetched_at timestamp",
    )
    got = {(r.page, r.fetches, r.last_status) for r in search_pages_of(pages).collect()}
    assert got == {(1, 1, 200), (2, 2, 200), (3, 0, None)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_search_page_coverage_lists_every_fetched_index_page(spark, request, which):
    base = request.getfixturevalue(which)
    pages = spark.read.parquet(os.path.join(base, "fetched_pages.parquet"))
    got = listings.search_page_coverage(spark, base).collect()
    urls = {r.url for r in got}
    fetched_index = {r.url for r in pages.filter(F.col("url").rlike(listings.INDEX_URL_PATTERN)).collect()}
    assert fetched_index <= urls
    by_search = {}
    for r in got:
        by_search.setdefault((r.building_type, r.transaction_type), []).append(r.page)
    for found in by_search.values():
        assert sorted(found) == list(range(1, len(found) + 1))
    for r in got:
        assert (r.fetches > 0) == (r.url in fetched_index)


def test_malformed_pages_keep_their_parts():
    # Pages made up to be broken in ways that fetched pages can be.
    from recordsmith.functions.html import page_parts_of

    def pushed(fields: str) -> str:
        return '<script type="text/javascript">dataLayer.push(' + fields + ");</script>"

    parts = page_parts_of('<![foo bar]><a href="/x">x</a>' + pushed('{"a":"\\ud83d","n":1e3,"m":1.50,"z":null}'))
    assert parts["links"] == ["/x"]
    import json
    assert json.loads(parts["payload"]) == {"a": "�", "n": "1e3", "m": "1.50", "z": "null"}
    assert page_parts_of(pushed('{"a":' + "[" * 100_000))["payload"] is None
    nested = page_parts_of('<div class="card aviso-datos"><ul><li>A\r<ul><li>B</li></ul></li><li>C</li></ul></div>')
    assert [i[0] for i in nested["items"]] == ["A", "B", "C"]
    assert "\r" not in nested["items"][0]


def test_a_huge_page_number_is_one_gap(spark):
    import datetime

    from recordsmith.plans.listings import search_pages_of

    site = "https://site.example/casas-en-venta-en-distrito-federal"
    page = f'<a href="{site}-pagina-2100000000.html">last</a>'
    pages = spark.createDataFrame([(f"{site}.html", 200, page, datetime.datetime(2018, 7, 1))],
                                  "url string, status int, html string, fetched_at timestamp")
    assert {(r.page, r.fetches, r.missing_before) for r in search_pages_of(pages).collect()} == {(1, 1, 0), (2_100_000_000, 0, 2_099_999_998)}
