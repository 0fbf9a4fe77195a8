"""Which landed texts count as well-formed, and what exports keep of outer spaces."""

import datetime as dt

from billtrail.plans.shred import shred_committees
from billtrail.schemas import BILL_XML
from billtrail.sources.bill_xml import parse_documents, valid_documents

ROOT = '<billhistory bill="89(R) HB 1"><caption>A</caption></billhistory>'
AT = dt.datetime(2025, 1, 1)


def documents(spark, texts):
    return spark.createDataFrame([(f"u{i}", "89R", AT, text) for i, text in enumerate(texts)], BILL_XML)


def test_anything_may_stand_around_the_root(spark):
    good = [ROOT, ROOT + "\n" * 80, "<!-- fetched " + "x" * 9000 + " -->" + ROOT, ROOT + "<!-- end -->",
            '<?xml version="1.0"?>' + " " * 600 + ROOT]
    bad = [ROOT[:-5], ROOT[:40], "<other/>", "text " + ROOT, ROOT + " text"]
    reasons = {row.doc_url: row.reason for row in parse_documents(documents(spark, good + bad)).collect()}
    assert [reasons[f"u{i}"] for i in range(10)] == [None] * 5 + ["malformed"] * 5


def test_joint_committees_are_rows_too(spark):
    text = ROOT.replace("<caption>A</caption>", '<committees><joint name="Budget" status="Out"/></committees>')
    rows = shred_committees(valid_documents(documents(spark, [text]), ["committees"])).collect()
    assert [(row.chamber, row.name) for row in rows] == [("joint", "Budget")]
