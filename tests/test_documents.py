"""Document jobs against a one-document-at-a-time Python reading of the same files."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

import brute_documents as brute
from billtrail import jobs
from billtrail.sources.bill_xml import TooManyRejectedDocuments
from helpers import assert_same_rows, spark_rows

CASES = {
    "quarantine_bad_documents": (partial(jobs.quarantine_bad_documents, budget=0.1), brute.quarantine),
    "read_bill_histories": (jobs.read_bill_histories, brute.summaries),
    "shred_bill_actions": (jobs.shred_bill_actions, brute.actions),
    "shred_bill_authors": (jobs.shred_bill_authors, brute.authors),
    "shred_bill_subjects": (jobs.shred_bill_subjects, brute.subjects),
    "shred_bill_companions": (jobs.shred_bill_companions, brute.companions),
    "shred_bill_committees": (jobs.shred_bill_committees, brute.committees),
    "shred_bill_versions": (jobs.shred_bill_versions, brute.versions),
    "bill_headers": (jobs.bill_headers, brute.headers),
    "bill_links": (jobs.bill_links, brute.links),
    "current_bills": (jobs.current_bills, brute.current_bills),
    "current_committee_status": (jobs.current_committee_status, brute.current_committee_status),
    "latest_documents": (jobs.latest_documents, brute.latest_documents),
    "companion_pick": (jobs.companion_pick, brute.companion_pick),
    "pending_documents": (jobs.pending_documents, brute.pending_documents),
    "id_normalisation": (jobs.id_normalisation, brute.id_normalisation),
    "refresh_bill_histories": (partial(jobs.refresh_bill_histories, budget=0.1), brute.refreshed_actions),
    "author_history_stream": (jobs.author_history_stream, brute.author_history),
    "current_companions": (jobs.current_companions, brute.current_companions),
    "current_links": (jobs.current_links, brute.current_links),
    "current_subjects": (jobs.current_subjects, brute.current_subjects),
    "current_versions": (jobs.current_versions, brute.current_versions),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_document_job(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, expected = CASES[name]
    assert_same_rows(spark_rows(job(spark, tables_dir)), expected(tables_dir))


@pytest.mark.parametrize("job", [jobs.quarantine_bad_documents, jobs.refresh_bill_histories])
def test_more_rejected_documents_than_allowed(spark, odd_dir, job):
    with pytest.raises(TooManyRejectedDocuments):
        job(spark, odd_dir)
