import pytest

from oracle import assert_same_rows
from xrayflow.functions.html_text import page_sections, visible_text
from xrayflow.plans import documents as D
from xrayflow.plans import pages as P

CASES = [(D.document_tag_audit, D.DOCUMENT_TAG_AUDIT_SQL), (D.build_document_records, D.BUILD_DOCUMENT_RECORDS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def test_document_records_round_trip(spark, sf001, tmp_path):
    from xrayflow.sources.record_source import read_records
    rows = D.build_document_records(spark, sf001, output=str(tmp_path / "d")).collect()
    back = read_records(spark, str(tmp_path / "d" / "records" / "*.tfrecord"),
                        "`image/filename` string, `image/class/origin` string, `image/encoded` binary").collect()
    assert sorted((r.url, r.origin) for r in rows) == sorted((b[0], b[1]) for b in back)


def test_visible_text():
    # Made-up page for the test.
    html = ('<html><head><title>T &amp; U</title><style>p{x:1}</style><script>var t="</p>";</script></head>'
            '<body><!-- hidden --><p>One&nbsp;two</p><p>thr<b>ee</b> &#233;&eacute;</p></body></html>')
    assert visible_text(html) == "T & U One two thr ee éé"
    assert visible_text(None) is None
    assert visible_text("<p></p>") == ""
    assert visible_text("<p>seen</p><!-- never closed <p>hidden</p>") == "seen"


def test_sections():
    html = '<title>X</title><div class="ad top">buy</div><article><h1>Head</h1><p>Body</p></article>'
    title, found = page_sections(html, [("div", "class", "ad"), ("article", None, None), ("h1", None, None)])
    assert title == "X"
    assert found == [(0, "buy"), (1, "Head Body"), (2, "Head")]


def test_page_jobs_cover_every_page(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    assert P.clean_html(spark, sf001).count() == pages.count()
    sections = P.extract_page_sections(spark, sf001)
    assert sections.select("page_id").distinct().count() == pages.count()


def test_section_rules_follow_site_and_title(spark):
    # Made-up pages: the rule names a domain, not the end of a host name.
    html = "<title>{}</title><h1>Head</h1>"
    pages = spark.createDataFrame([(1, "https://example.com/a", html.format("News")), (2, "https://m.example.com/", html.format("News")),
                                   (3, "https://notexample.com/", html.format("News")), (4, "https://example.com/b", html.format("Shop"))],
                                  "page_id long, url string, html string")
    rule = P.SectionRule("headline", "h1", site="example.com", title="^News")
    assert sorted(r.page_id for r in P.extract_sections(pages, [rule]).collect()) == [1, 2]


def test_rejected_tag_rows_are_kept_whole(spark, odd, tmp_path):
    D.build_document_records(spark, odd, output=str(tmp_path / "d"))
    rejects = spark.read.parquet(str(tmp_path / "d" / "rejects"))
    tags = spark.read.parquet(f"{odd}/document_tags.parquet").select("path", *D.TAG_COLUMNS)
    tagged = rejects.where("reason <> 'no_tags'").drop("reason")
    assert tagged.count() > 0 and tagged.exceptAll(tags.select(*tagged.columns)).count() == 0
    assert rejects.where("reason = 'no_tags'").select("path").distinct().count() == rejects.where("reason = 'no_tags'").count()
