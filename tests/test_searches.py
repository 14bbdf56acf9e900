import datetime as dt
import glob
import os
import time

import pytest

from recordsmith.functions.html import page_parts_of
from recordsmith.plans import listings

SITE = "https://www.casas.test"


def links(*hrefs):
    return "".join(f'<a href="{h}">x</a>' for h in hrefs)


@pytest.fixture(scope="module")
def fetched(spark):
    """Made-up pages: two searches with listings, one of them on three pages, and one that leads nowhere."""
    rent, sale = "casas-en-renta-en-distrito-federal", "departamentos-en-venta-en-distrito-federal"
    listing = '<div class="card aviso-datos"><ul><li>%d Recámaras</ul></div>'
    pages = {
        f"/{rent}.html": links("/propiedades/a.html", "/propiedades/a.html", "/propiedades/b.html"),
        f"/{rent}-pagina-2.html?from=1": links("/propiedades/b.html", "/propiedades/c.html", "/propiedades/gone.html"),
        f"/{rent}-pagina-4.html": links("/propiedades/a.html"),
        f"/{sale}.html": links("/propiedades/a.html"),
        "/casas-en-venta-en-distrito-federal.html": links("/propiedades/never-fetched.html", "https://other.test/propiedades/a.html"),
        f"/{rent}-pagina-2/more.html": links("/propiedades/d.html"), "/about.html": links("/propiedades/d.html"),
        **{f"/propiedades/{name}.html": listing % i for i, name in enumerate("abcd")}, "/propiedades/gone.html": None,
    }
    rows = [(SITE + path, 200 if html else 404, html, dt.datetime(2018, 7, 1)) for path, html in pages.items()]
    return spark.createDataFrame(rows, "url string, status int, html string, fetched_at timestamp")


def test_searches_lead_to_the_listings_of_all_their_pages(fetched):
    found, missing = listings.followed_searches(fetched)
    got = sorted((r.building_type, r.search_transaction, r.url.removeprefix(f"{SITE}/propiedades/"), r.rooms) for r in found.collect())
    assert got == [("appartment", "sale", "a.html", 0), *[("house", "rent", f"{n}.html", i) for i, n in enumerate("abc")]]
    # The second page has another address than the one that pages are expected at; the third was never fetched.
    assert sorted((r.page, r.url.rpartition("-")[2]) for r in missing.collect()) == [(2, "2.html"), (3, "3.html")]


def test_each_search_has_a_file_and_an_empty_one_has_its_header(fetched, tmp_path):
    listings.export_searches(listings.followed_searches(fetched)[0], str(tmp_path / "out"))
    header = ",".join(listings.LISTING_COLUMNS)
    lines = {}
    for building, transaction in listings.SEARCHES:
        (file,) = glob.glob(os.path.join(tmp_path, "out", f"{building}-{transaction}", "part-*"))
        with open(file, encoding="utf-8") as text:
            first, *rest = text.read().splitlines()
        assert first == header
        lines[building, transaction] = len(rest)
    assert lines == {("house", "rent"): 3, ("house", "sale"): 0, ("appartment", "rent"): 0, ("appartment", "sale"): 1}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rows_are_those_of_the_listing_table(spark, request, which):
    base = request.getfixturevalue(which)
    got = listings.listings_per_search(spark, base)
    rows = {r.url: tuple(r) for r in listings.listings_of(spark.read.parquet(f"{base}/fetched_pages.parquet")).collect()}
    slugs = {f"/{listings.BUILDING_SLUGS[b]}-en-{listings.TRANSACTION_SLUGS[t]}-en-distrito-federal": (b, t) for b, t in listings.SEARCHES}
    want = set()
    for page in listings.links_of(listings.ok_pages(spark.read.parquet(f"{base}/fetched_pages.parquet"))).collect():
        origin, _, path = page.url.partition("/propiedades")[0].rpartition("/")
        path = "/" + path.partition("?")[0].removesuffix(".html")
        search = slugs.get(path.partition("-pagina-")[0])
        if search and page.href.startswith("/propiedades") and page.href.endswith(".html") and origin + page.href in rows:
            want.add((*search, *rows[origin + page.href]))
    assert want and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("fragment", ["<a ", "<div></p>", "<ul><li>x", "<a href='", "<!--", "</", "<a x=\"", "<script>", "<p/>"])
def test_no_page_takes_longer_than_its_length_asks(fragment):
    # Deliberately broken markup.
    started = time.process_time()
    page_parts_of('<div class="card aviso-datos">' + fragment * (1_000_000 // len(fragment)))
    assert time.process_time() - started < 20
