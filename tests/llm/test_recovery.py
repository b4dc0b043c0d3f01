"""Runs that stopped early, tables without rows and files from other tools, all made up for the tests."""

import gzip
import os

from docsync.llm.exact_duplicates import DigestIndex, drop_duplicates
from docsync.llm.quality import keep_good_documents, score_documents
from docsync.llm.secrets import scan_versions
from docsync.llm.web_archives import parse_warc, read_arc, read_warc, write_warc


def test_a_ledger_whose_first_run_crashed_is_usable(spark, workdir):
    os.makedirs(f"{workdir}/ledger/_temporary/0")
    versions = spark.createDataFrame([("a", "token: abcdefgh")], "path string, text string")
    assert [len(r.spans) for r in scan_versions(versions, f"{workdir}/ledger").collect()] == [1]


def test_a_digest_index_keeps_its_number_of_buckets(spark, table, workdir):
    docs = table([(i, f"text {i % 30}") for i in range(40)])
    assert drop_duplicates(docs, DigestIndex(spark, f"{workdir}/index", buckets=8)).count() == 30
    spark.sql(f"DROP TABLE {DigestIndex(spark, f'{workdir}/index').table}")  # as another session would find it
    assert drop_duplicates(docs, DigestIndex(spark, f"{workdir}/index", buckets=3)).count() == 30


def test_quality_of_no_documents_and_with_clashing_names(spark, table, prose):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    docs = table([(i, prose(i, 60) if i % 2 else "a a " * 60) for i in range(60)])
    assert score_documents(docs.limit(0), labels).count() == 0
    assert keep_good_documents(docs.limit(0), labels).count() == 0
    kept = keep_good_documents(docs.withColumnRenamed("source", "quality_features"), labels)
    assert "quality_features" in kept.columns and {r.quality_features for r in kept.collect()} == {"x"}


def test_archives_of_other_tools(spark, workdir):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    assert [(r["record_type"], r["uri"], r["payload"]) for r in parse_warc(gzip.compress(info))] == [("warcinfo", None, b"abcde")]
    block = b"1 0 tools\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain %d\n%s\ndns:example.org 192.0.2.1 20200101000000 text/dns 7\n1 2 3 4\n" % (len(block), block)
    os.makedirs(f"{workdir}/arc")
    with open(f"{workdir}/arc/x.arc", "wb") as f:
        f.write(arc)
    write_warc(read_arc(spark, f"{workdir}/arc"), f"{workdir}/warc")
    assert [(r.record_type, r.uri, bytes(r.payload)) for r in read_warc(spark, f"{workdir}/warc").collect()] == [("resource", "dns:example.org", b"1 2 3 4")]
