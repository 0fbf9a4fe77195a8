"""A plain-Python reading of landed bill documents, used as the expected result.

It applies the documented rules one document at a time with the standard
library's XML parser; the library computes the same thing as Spark jobs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq

BASE = "https://capitol.example/BillLookup/"
PAGES = [("history", "History.aspx"), ("text", "Text.aspx"), ("actions", "Actions.aspx"),
         ("companions", "Companions.aspx"), ("amendments", "Amendments.aspx"), ("authors", "Authors.aspx"),
         ("sponsors", "Sponsors.aspx"), ("captions", "Captions.aspx"), ("bill_stages", "BillStages.aspx")]
VERSION_LISTS = [("bill", "Bill"), ("analysis", "Analysis"), ("fiscalNote", "Fiscal Note")]


def load(tables_dir):
    rows = pq.read_table(f"{tables_dir}/bill_xml.parquet").to_pylist()
    return [(r["doc_url"], r["leg_id"], r["fetched_at"], r["content"]) for r in rows]


def classify(content):
    """(reason, root) for one landed text."""
    if content is None or content.strip() == "":
        return "empty", None
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return "malformed", None
    if root.tag != "billhistory":
        return "malformed", None
    status = root.find("status")
    if status is not None and "ERROR: Bill does not exist." in (status.text or ""):
        return "not_found", root
    return None, root


def split_attr(attr):
    if attr is None or attr.count(") ") != 1:
        return None, None
    leg, bill = attr.split(") ")
    return bill.replace(" ", ""), leg.replace("(", "")


def text(el):
    return None if el is None else (el.text or "").strip()


def names(el):
    if el is None:
        return []
    return [n.strip() for n in (el.text or "").split("|") if n.strip() != ""]


def valid_docs(tables_dir):
    """Distinct accepted landed rows as (doc_url, fetched_at, bill_id, leg_id, root, content)."""
    out = []
    for doc_url, _leg, fetched_at, content in sorted(set(load(tables_dir)), key=lambda r: (r[0], r[2], r[3] or "")):
        reason, root = classify(content)
        if reason is None:
            bill_id, leg_id = split_attr(root.get("bill"))
            out.append((doc_url, fetched_at, bill_id, leg_id, root, content))
    return out


def quarantine(tables_dir):
    counts = Counter()
    legs = {}
    for doc_url, leg, fetched_at, content in load(tables_dir):
        reason, _ = classify(content)
        if reason is not None:
            counts[(doc_url, fetched_at, reason)] += 1
            legs.setdefault((doc_url, fetched_at, reason), leg)
    return Counter({(u, f, legs[(u, f, r)], r, n): 1 for (u, f, r), n in counts.items()})


def versions_of(root):
    rows = []
    doc_types = root.find("billtext/docTypes")
    for tag, label in VERSION_LISTS:
        lst = None if doc_types is None else doc_types.find(f"{tag}/versions")
        for i, v in enumerate([] if lst is None else lst.findall("version"), start=1):
            rows.append((label, i, text(v.find("versionDescription")), text(v.find("WebHTMLURL")),
                         text(v.find("WebPDFURL")), text(v.find("FTPHTMLURL")), text(v.find("FTPPDFURL"))))
    return rows


def summaries(tables_dir):
    out = set()
    for u, f, b, l, root, _ in valid_docs(tables_dir):
        cap = root.find("caption")
        acts = root.find("actions")
        subs = root.find("subjects")
        out.add((u, f, b, l, text(cap), None if cap is None else cap.get("version"), text(root.find("lastaction")),
                 len(names(root.find("authors"))), len(names(root.find("coauthors"))),
                 0 if acts is None else len(acts.findall("action")),
                 0 if subs is None else len(subs.findall("subject")), len(versions_of(root))))
    return Counter(out)


def actions(tables_dir):
    out = set()
    for u, f, b, l, root, _ in valid_docs(tables_dir):
        for a in root.findall("actions/action"):
            out.add((u, f, b, l, *[text(a.find(t)) for t in
                                   ("actionNumber", "date", "description", "comment", "actionTimestamp")]))
    return Counter(out)


def per_document(tables_dir, rows_of):
    """Rows of each distinct parsed document; exact copies of a document count once."""
    seen = set()
    out = Counter()
    for u, f, b, l, root, content in valid_docs(tables_dir):
        rows = tuple(rows_of(root))
        if (u, f, b, l, rows) in seen:
            continue
        seen.add((u, f, b, l, rows))
        for r in rows:
            out[(u, f, b, l, *r)] += 1
    return out


def authors(tables_dir):
    return per_document(tables_dir, lambda root: [(n, "Author") for n in names(root.find("authors"))]
                        + [(n, "Coauthor") for n in names(root.find("coauthors"))])


def split_subject(s):
    s = s.strip()
    if "(" not in s:
        return s, None
    i = s.rindex("(")
    inside = s[i + 1:]
    return s[:i].rstrip(" "), inside.split(")")[0]


def subjects(tables_dir):
    return per_document(tables_dir, lambda root: [split_subject(text(s)) for s in root.findall("subjects/subject")])


def companion_rows(root):
    rows = []
    for line in re.split(r"\r?\n", text(root.find("companions")) or ""):
        parts = line.split(" by ")
        if len(parts) != 2:
            continue
        rest = parts[1]
        if "," in rest:
            author, rel = rest.rsplit(",", 1)
            rows.append((parts[0].replace(" ", ""), author.strip(), rel.strip()))
        else:
            rows.append((parts[0].replace(" ", ""), rest.strip(), None))
    return rows


def companions(tables_dir):
    return per_document(tables_dir, companion_rows)


def vote(v):
    v = (v or "").strip()
    try:
        return int(v) if v else 0
    except ValueError:
        return 0


def committee_rows(root):
    rows = []
    box = root.find("committees")
    for tag in ("house", "senate"):
        for c in [] if box is None else box.findall(tag):
            rows.append((tag, (c.get("name") or "").strip(), (c.get("status") or "").strip(),
                         vote(c.get("ayeVotes")), vote(c.get("nayVotes")),
                         vote(c.get("presentNotVotingVotes")), vote(c.get("absentVotes"))))
    return rows


def committees(tables_dir):
    return per_document(tables_dir, committee_rows)


def versions(tables_dir):
    out = set()
    for u, f, b, l, root, _ in valid_docs(tables_dir):
        for r in versions_of(root):
            out.add((u, f, b, l, *r))
    return Counter(out)


def headers(tables_dir):
    out = set()
    for u, f, b, l, root, _ in valid_docs(tables_dir):
        last = text(root.find("lastaction"))
        if last is None:
            continue
        parts = last.split(" ", 2)
        if len(parts) < 2:
            continue
        cap = root.find("caption")
        out.add((u, f, b, l, text(cap), None if cap is None else cap.get("version"),
                 parts[0], parts[1], parts[2] if len(parts) > 2 else None))
    return Counter(out)


def links(tables_dir):
    keys = {(b, l) for _, _, b, l, _, _ in valid_docs(tables_dir)}
    return Counter({(b, l, *[f"{BASE}{p}?LegSess={l}&Bill={b}" for _, p in PAGES]): 1 for b, l in keys})


def latest_by(tables_dir, key):
    best = {}
    for row in valid_docs(tables_dir):
        k = (row[2], row[3])
        if k not in best or key(row) < key(best[k]):
            best[k] = row
    return best


def by_url(row):
    return (-row[1].timestamp(), row[0], row[5])


def pad(d):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", d or "")
    if not m:
        return d
    import datetime as dt
    try:
        return dt.date(int(m[3]), int(m[1]), int(m[2])).strftime("%m/%d/%Y")
    except ValueError:
        return d


CHAMBER = {"H": "House", "S": "Senate", "J": "Joint", "E": "Executive"}


def current_bills(tables_dir):
    best = latest_by(tables_dir, lambda r: (-r[1].timestamp(), -len(r[5]), r[5]))
    out = Counter()
    for (b, l), (u, f, _, _, root, _) in best.items():
        cap = root.find("caption")
        last = text(root.find("lastaction"))
        parts = last.split(" ", 2) if last is not None else []
        date = pad(parts[0]) if parts else None
        chamber = CHAMBER.get(parts[1], "Unknown") if len(parts) > 1 else None
        rest = parts[2] if len(parts) > 2 else None
        if rest is not None:
            rest = rest.replace(" . . .", " " + date)
        out[(b, l, text(cap), None if cap is None else cap.get("version"), date, chamber, rest, f)] += 1
    return out


def current_committee_status(tables_dir):
    out = Counter()
    for (b, l), row in latest_by(tables_dir, by_url).items():
        for tag, name, status, aye, nay, _, _ in committee_rows(row[4]):
            if name.strip() == "":
                continue
            out[(b, l, {"house": "House", "senate": "Senate"}.get(tag, "Unknown"), name.replace("&", "and"),
                 status, aye, nay)] += 1
    return out


def latest_documents(tables_dir):
    out = Counter()
    for (b, l), row in latest_by(tables_dir, by_url).items():
        vs = versions_of(row[4])

        def newest(kind):
            of = [v for v in vs if v[0] == kind]
            return of[-1][4] if of else None
        intro = [v for v in vs if v[0] == "Bill" and v[2] == "Introduced"]
        out[(b, l, newest("Bill"), newest("Fiscal Note"), newest("Analysis"), intro[0][4] if intro else None)] += 1
    return out


def companion_pick(tables_dir):
    known = {(b, l) for _, _, b, l, _, _ in valid_docs(tables_dir)}
    out = Counter()
    for (b, l), row in latest_by(tables_dir, by_url).items():
        ids = [c[0] for c in companion_rows(row[4])]
        if not ids:
            continue
        c = min(ids)
        link = f"{BASE}History.aspx?LegSess={l}&Bill={c}" if (c, l) in known else None
        out[(b, l, c, link)] += 1
    return out


def pending_documents(tables_dir):
    urls = set()
    for *_, root, _ in valid_docs(tables_dir):
        for v in versions_of(root):
            if v[6] is not None and v[6].strip() != "":
                urls.add(v[6])
    return Counter({(u,): 1 for u in urls})


def id_normalisation(tables_dir):
    out = set()
    for *_, root, _ in valid_docs(tables_dir):
        attr = root.get("bill")
        out.add(("document", attr, *split_attr(attr)))
    agenda = pq.read_table(f"{tables_dir}/meeting_agenda.parquet").column("bill_id").to_pylist()
    for raw in set(agenda):
        out.add(("agenda", raw, None if raw is None else raw.replace(" ", ""), None))
    return Counter(out)


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def author_history(tables_dir):
    spans = {}
    for _, f, b, l, root, _ in valid_docs(tables_dir):
        for kind, el in (("Author", "authors"), ("Coauthor", "coauthors")):
            for n in names(root.find(el)):
                k = (b, l, n, kind)
                lo, hi = spans.get(k, (minute(f), minute(f)))
                spans[k] = (min(lo, minute(f)), max(hi, minute(f)))
    return Counter({(*k, lo, hi): 1 for k, (lo, hi) in spans.items()})


def refreshed_actions(tables_dir):
    spans = {}
    for r in pq.read_table(f"{tables_dir}/bill_actions.parquet").to_pylist():
        k = tuple(r[c] for c in ("bill_id", "leg_id", "action_number", "action_date", "description", "comment",
                                 "action_timestamp"))
        lo, hi = spans.get(k, (r["first_seen_at"], r["last_seen_at"]))
        spans[k] = (min(lo, r["first_seen_at"]), max(hi, r["last_seen_at"]))
    for _, f, b, l, root, _ in valid_docs(tables_dir):
        for a in root.findall("actions/action"):
            k = (b, l, *[text(a.find(t)) for t in ("actionNumber", "date", "description", "comment",
                                                   "actionTimestamp")])
            lo, hi = spans.get(k, (minute(f), minute(f)))
            spans[k] = (min(lo, minute(f)), max(hi, minute(f)))
    return Counter({(*k, lo, hi): 1 for k, (lo, hi) in spans.items()})


def current_of(tables_dir, rows_of):
    """Rows of each bill's newest sighting in the history of ``rows_of``'s children.

    The history holds each distinct (bill, child) with its first and last
    observation minute; the current rows are those whose last sighting is
    the bill's latest.
    """
    last = {}
    for _, f, b, l, root, _ in valid_docs(tables_dir):
        for r in rows_of(root):
            k = (b, l, *r)
            last[k] = max(last.get(k, minute(f)), minute(f))
    newest = {}
    for k, t in last.items():
        newest[k[:2]] = max(newest.get(k[:2], t), t)
    return Counter({k: 1 for k, t in last.items() if t == newest[k[:2]]})


def current_companions(tables_dir):
    return current_of(tables_dir, companion_rows)


def current_links(tables_dir):
    return links(tables_dir)


def topics_by_title(tables_dir):
    """Topics of each upper-cased subject heading; quoted topics may hold commas."""
    topics = {}
    for row in pq.read_table(f"{tables_dir}/topic_crosswalk.parquet").to_pylist():
        if row["gsi"] is not None and row["categories"] is not None:
            quoted = re.findall('"([^"]*)"', row["categories"])
            plain = re.sub('"[^"]*"(, )?', "", row["categories"]).strip(", ").split(", ")
            topics.setdefault(row["gsi"].upper(), set()).update(quoted + plain)
    return {title: tuple(sorted(found)) for title, found in topics.items()}


def current_subjects(tables_dir):
    rows = current_of(tables_dir, lambda root: [split_subject(text(s)) for s in root.findall("subjects/subject")])
    topics = topics_by_title(tables_dir)
    return Counter({(*k, topics.get(((k[2] or "").split("--")[0] or k[2] or "").upper())): n for k, n in rows.items()})


def current_versions(tables_dir):
    texts = {}
    for row in pq.read_table(f"{tables_dir}/bill_texts.parquet").to_pylist():
        if row["text"] is not None:
            texts[row["ftp_pdf_url"]] = min(row["text"], texts.get(row["ftp_pdf_url"], row["text"]))
    return Counter({(*k, texts.get(k[-1])): n for k, n in current_of(tables_dir, versions_of).items()})
