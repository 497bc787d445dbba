"""Archives of pages whose ids repeat."""

from cargoflow.llm.warc import archived_pages


def test_only_the_copied_version_of_a_page_is_a_revisit(spark):
    copied, own = "a" * 200, "b" * 300
    pages = spark.createDataFrame([(1, "u", copied), (2, "v", copied), (2, "v", own)], "page_id long, url string, html string")
    found = {(r.page_id, r.payload_bytes, r.record_type) for r in archived_pages(pages, "page_id", "url", "html").collect()}
    assert found == {(1, 200, "response"), (2, 200, "revisit"), (2, 300, "response")}
