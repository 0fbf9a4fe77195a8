"""Landed web pages of the legislature's site, read into rows.

Every reader takes a table of landed pages ``(url, content, …)`` (plus any
label columns, such as ``chamber`` or ``leg_id``, which are carried
through) and returns typed rows.  Pages are read with Spark's own regular
expression functions, one page per row, so reading runs inside the JVM on
every executor and a large landing spreads over the cluster like any other
table.  Most structures read here are flat (a table's rows and cells, a list
of anchors, labelled paragraphs); the patterns match an element's start
tag with its attributes in any order.  Where tables lie in one another,
:func:`nth_table` matches them by depth.

Text is taken from the markup by dropping tags, decoding the common
entities and turning non-breaking spaces into spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Named entities decoded in page text, with their characters; ``&amp;`` is decoded last.
ENTITIES = [("&nbsp;", " "), ("&#160;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
            ("&#34;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")]


def decode_entities(col: Column | str) -> Column:
    """Decode the common HTML entities; a non-breaking space becomes a space."""
    out = _c(col)
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(out, F.lit("\u00a0"), F.lit(" "))


def html_text(col: Column | str) -> Column:
    """The text of a piece of markup: tags dropped, entities decoded, spaces collapsed and trimmed."""
    no_tags = F.regexp_replace(F.regexp_replace(_c(col), r"(?i)<br\s*/?>", " "), r"<[^>]*>", "")
    return F.trim(F.regexp_replace(decode_entities(no_tags), r"\s+", " "))


def elements(col: Column | str, tag: str, attr_pattern: str = "", group: int = 0) -> Column:
    """All ``<tag …>…</tag>`` elements (not nested in one another) whose start tag matches ``attr_pattern``.

    ``group=0`` returns whole elements and ``group=1`` their inner markup.
    """
    pattern = rf"(?is)<{tag}\b(?=[^>]*{attr_pattern})[^>]*>(.*?)</{tag}\s*>"
    return F.regexp_extract_all(_c(col), F.lit(pattern), group)


def _quoted(markup: Column, pattern_before: str) -> Column:
    """The quoted value that follows ``pattern_before``: ``"…"`` or ``'…'``, each up to its own quote."""
    double = F.regexp_extract(markup, pattern_before + r'"([^"]*)"', 1)
    single = F.regexp_extract(markup, pattern_before + r"'([^']*)'", 1)
    return F.when(markup.rlike(pattern_before + '"'), double).otherwise(single)


def attribute(element: Column | str, name: str) -> Column:
    """The value of attribute ``name`` in the element's start tag (NULL when absent)."""
    start = F.regexp_extract(_c(element), r"(?s)^\s*(<[^>]*>)", 1)
    value = _quoted(start, rf"(?i)\b{name}\s*=\s*")
    return F.when(start.rlike(rf"(?i)\b{name}\s*="), decode_entities(value))


def absolute_url(base: Column | str, href: Column | str) -> Column:
    """``href`` resolved against the page URL ``base`` (scheme, root-relative or relative)."""
    base, href = _c(base), _c(href)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*:)", 1)
    folder = F.regexp_replace(F.regexp_replace(base, r"[?#].*$", ""), r"[^/]*$", "")
    return (F.when(href.isNull() | (href == ""), F.lit(None).cast("string"))
            .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(F.concat(folder, href)))


def _rows_of_first_table(content: Column, table_pattern: str = "") -> Column:
    """The ``<tr>`` elements of the first table whose start tag matches ``table_pattern``."""
    table = F.get(elements(content, "table", table_pattern, 1), 0)
    return elements(F.coalesce(table, F.lit("")), "tr")


def nth_table(content: Column | str, index: int) -> Column:
    """Inner markup of the page's table number ``index`` (from 0), counted by start tags, nested ones too.

    The table ends at the end tag of its own depth, or with the page if that
    is missing.  Tables inside it become plain text of the cell they lie in:
    their row and cell tags are replaced by spaces.  NULL when the page has
    fewer tables.
    """
    content = _c(content)
    pattern = r"(?is)<table\b[^>]*>|</table\s*>"
    tags = F.regexp_extract_all(content, F.lit(pattern), 0)
    between = F.split(content, pattern, -1)
    starts = F.filter(F.sequence(F.lit(0), F.size(tags) - 1), lambda i: ~F.get(tags, i).startswith("</"))
    start = F.when(F.size(tags) > 0, F.get(starts, F.lit(index)))

    def step(table: Column, i: Column) -> Column:
        closes = F.get(tags, i).startswith("</")
        # -1 once the table has ended.
        depth = (F.when(table["depth"] < 0, -1).when(closes & (table["depth"] == 1), -1)
                 .when(closes, table["depth"] - 1).otherwise(table["depth"] + 1))
        markup = F.get(between, i + 1)
        as_text = F.regexp_replace(markup, r"(?i)</?(?:t[rdh]|thead|tbody|tfoot|caption)\b[^>]*>", " ")
        return F.struct(depth.cast("int").alias("depth"), F.concat(
            table["text"], F.when(depth < 0, "").when(depth == 1, markup).otherwise(F.concat(F.lit(" "), as_text)))
            .alias("text"))

    return F.aggregate(F.sequence(start, F.size(tags) - 1),
                       F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), step, lambda table: table["text"])


def _cells(row: Column) -> Column:
    """Inner markup of each ``td`` or ``th`` cell of a row, in order."""
    return F.regexp_extract_all(row, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)


def _hrefs(markup: Column) -> Column:
    return F.regexp_extract_all(markup, F.lit(r"""(?i)<a\b[^>]*\bhref\s*=\s*["']([^"']*)["']"""), 1)


def _first_link(markup: Column, ext: str) -> Column:
    """The first link in the markup whose path ends in ``ext`` (``.htm``/``.html`` or ``.pdf``)."""
    links = F.filter(_hrefs(markup), lambda h: F.lower(F.regexp_replace(h, r"[?#].*$", "")).rlike(ext + "$"))
    return F.get(F.transform(links, decode_entities), 0)


def read_committee_index(pages: DataFrame) -> DataFrame:
    """Every committee anchor (``<a id="CmteList">``) of the committee index pages.

    Returns ``(name, link, …labels)`` with the link made absolute against the
    page URL.
    """
    labels = [c for c in pages.columns if c not in ("url", "content")]
    anchors = pages.select("url", *labels, F.explode(elements("content", "a", r'\bid\s*=\s*"CmteList"')).alias("a"))
    return anchors.select(html_text(F.regexp_extract("a", r"(?is)^<a\b[^>]*>(.*)</a\s*>$", 1)).alias("name"),
                          absolute_url(F.col("url"), attribute("a", "href")).alias("link"), *labels)


LISTING_COLUMNS = ["date", "time", "subcommittee", "hearing_notice_html", "hearing_notice_pdf", "minutes_html",
                   "minutes_pdf", "witness_list_html", "witness_list_pdf", "comments"]


def read_meeting_listings(pages: DataFrame) -> DataFrame:
    """Meetings listed in ``table#tblMeetings`` of each committee's meetings page.

    Rows with at least seven cells and no header cell count; the cells are
    date, time, subcommittee, then the notice, minutes and witness-list
    cells (each giving its first HTML and first PDF link, made absolute) and
    comments.  Returns ``(url, …labels, row_number, date, time, …)``.
    """
    labels = [c for c in pages.columns if c not in ("url", "content")]
    rows = pages.select("url", *labels, F.posexplode(_rows_of_first_table(F.col("content"), r'\bid\s*=\s*"tblMeetings"'))
                        .alias("row_number", "tr"))
    cells = rows.where(~F.col("tr").rlike(r"(?i)<th\b")).withColumn("cells", _cells(F.col("tr")))

    def cell(i: int) -> Column:
        return F.get(F.col("cells"), i)

    def link(i: int, ext: str) -> Column:
        return absolute_url(F.col("url"), _first_link(cell(i), ext))

    return cells.where(F.size("cells") >= 7).select(
        "url", *labels, F.col("row_number").cast("bigint").alias("row_number"),
        html_text(cell(0)).alias("date"), html_text(cell(1)).alias("time"), html_text(cell(2)).alias("subcommittee"),
        link(3, r"\.html?").alias("hearing_notice_html"), link(3, r"\.pdf").alias("hearing_notice_pdf"),
        link(4, r"\.html?").alias("minutes_html"), link(4, r"\.pdf").alias("minutes_pdf"),
        link(5, r"\.html?").alias("witness_list_html"), link(5, r"\.pdf").alias("witness_list_pdf"),
        html_text(cell(6)).alias("comments"))


def _labels(pages: DataFrame) -> list[str]:
    return [c for c in pages.columns if c not in ("url", "content")]


def _anchor_rows(markup: Column, url: Column, status: str) -> Column:
    """``(bill_id, link, author, description, status)`` for every anchor of a listed-bills section."""
    return F.transform(elements(markup, "a"), lambda a: F.struct(
        html_text(a).alias("bill_id"), absolute_url(url, attribute(a, "href")).alias("link"),
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("description"),
        F.lit(status).alias("status")))


def _session_digits(anchor: Column) -> Column:
    """The session of a bill's anchor with only its digits kept: ``89R`` gives ``89`` (NULL without one)."""
    of_link = F.regexp_extract(attribute(anchor, "href"), r"[?&]LegSess=([^&#]*)", 1)
    digits = F.regexp_replace(F.coalesce(attribute(anchor, "data-session"), of_link), r"[^0-9]", "")
    return F.nullif(digits, F.lit(""))


def _labelled_line(lines: Column, label: str) -> Column:
    """The text after ``label`` on the first paragraph line that starts with it."""
    hit = F.get(F.filter(lines, lambda x: x.startswith(label)), 0)
    return F.trim(F.substring(hit, F.lit(len(label) + 1), F.length(hit)))


def read_hearing_notices(pages: DataFrame) -> DataFrame:
    """Committee hearing notices: the meeting's header and its listed bills.

    Header lines are ``p.MsoNormal`` paragraphs starting ``COMMITTEE:``,
    ``TIME & DATE:`` and ``PLACE:`` (which may also hold ``CHAIR:``).
    Scheduled bills are the rows styled ``page-break-inside:avoid``, each
    ``<a>id</a> author<br>description<br>``; anchors after a ``Bills
    deleted`` or ``Bills added`` heading are listed with that status.  A page
    with fewer than two ``MsoNormalTable`` tables is not a notice and gives
    no row.  Returns ``(meeting_url, …labels, committee, time_date, place,
    chair, items, sessions)`` where ``items`` is an array of ``(bill_id, link,
    author, description, status)`` and ``sessions`` holds each item's session
    digits: those of its anchor's ``data-session``, else of its link.
    """
    labels = _labels(pages)
    content, url = F.col("content"), F.col("url")
    n_tables = F.size(F.regexp_extract_all(content, F.lit(r"(?i)<table\b[^>]*MsoNormalTable"), 0))
    lines = F.transform(elements(content, "p", r"class\s*=\s*\"?[^\">]*MsoNormal", 1), html_text)
    place_line = _labelled_line(lines, "PLACE:")
    has_chair = place_line.contains("CHAIR:")
    scheduled_part = F.regexp_extract(content, r"(?is)^(.*?)(?:Bills deleted|Bills added|\z)", 1)
    deleted_part = F.regexp_extract(content, r"(?is)Bills deleted(.*?)(?:Bills added|\z)", 1)
    added_part = F.regexp_extract(content, r"(?is)Bills added(.*)\z", 1)

    def scheduled(tr: Column) -> Column:
        after = F.regexp_extract(tr, r"(?is)</a\s*>(.*)$", 1)
        author = F.regexp_extract(after, r"(?is)^(.*?)<br\s*/?>", 1)
        rest = F.regexp_extract(after, r"(?is)<br\s*/?>(.*)$", 1)
        description = F.regexp_replace(rest, r"(?is)<br\s*/?>.*$", "")
        anchor = F.get(elements(tr, "a"), 0)
        return F.struct(html_text(anchor).alias("bill_id"), absolute_url(url, attribute(anchor, "href")).alias("link"),
                        F.nullif(html_text(author), F.lit("")).alias("author"),
                        F.nullif(html_text(description), F.lit("")).alias("description"),
                        F.lit("scheduled").alias("status"))

    rows = elements(scheduled_part, "tr", r"style\s*=\s*\"[^\"]*page-break-inside:\s*avoid")
    items = F.concat(F.transform(rows, scheduled), _anchor_rows(deleted_part, url, "deleted"),
                     _anchor_rows(added_part, url, "added"))
    anchors = F.concat(F.transform(rows, lambda tr: F.get(elements(tr, "a"), 0)), elements(deleted_part, "a"),
                       elements(added_part, "a"))
    return (pages.where(n_tables >= 2)
            .select(url.alias("meeting_url"), *labels,
                    _labelled_line(lines, "COMMITTEE:").alias("committee"),
                    _labelled_line(lines, "TIME & DATE:").alias("time_date"),
                    F.trim(F.when(has_chair, F.substring_index(place_line, "CHAIR:", 1)).otherwise(place_line))
                    .alias("place"),
                    F.when(has_chair, F.trim(F.substring_index(place_line, "CHAIR:", -1))).alias("chair"),
                    items.alias("items"), F.transform(anchors, _session_digits).alias("sessions")))


STAGE_COLUMNS = ["stage", "stage_title", "stage_date", "div_class", "after_status", "stage_text"]


def read_stage_pages(pages: DataFrame) -> DataFrame:
    """The stage boxes of each bill's stages page.

    Inside ``div.bill-status`` each ``stage-box`` div holds the stage label,
    title and (optionally) date on separate lines (a blank line is NULL);
    its class ends in the
    box's state.  The image that follows a box, in a ``div`` of its own or
    not, is named ``pass`` or ``fail``, which gives ``after_status`` (NULL
    without an image).  The detail text of a stage comes from the
    ``div.stageText`` that follows the ``div.stageLabel`` with the same label
    (NULL when there is none); boxes that repeat a label take its texts in
    turn, or the first one if there are fewer.  A ``div`` without attributes
    that starts with ``Stage`` and a number is a box without a class.
    Returns ``(…labels, stage, stage_title, stage_date, div_class,
    after_status, stage_text)``, one row per box.
    """
    labels = _labels(pages)
    box_pattern = (r"(?is)(?:<div\b(?=[^>]*class\s*=\s*\"[^\"]*stage-box)[^>]*>|<div\s*>(?=\s*Stage\s+\d)).*?</div\s*>"
                   r"(?:\s*(?:<div\b[^>]*>\s*)?<img\b[^>]*>)?")
    details = F.regexp_extract_all(
        F.col("content"),
        F.lit(r"(?is)<div\b[^>]*class\s*=\s*\"stageLabel\"[^>]*>(.*?)</div\s*>\s*"
              r"<div\b[^>]*class\s*=\s*\"stageText\"[^>]*>.*?</div\s*>"), 0)
    texts = F.transform(details, lambda d: F.named_struct(
        F.lit("label"), html_text(F.regexp_extract(d, r"(?is)^<div[^>]*>(.*?)</div", 1)),
        F.lit("text"), html_text(F.regexp_extract(d, r"(?is)stageText\"[^>]*>(.*?)</div\s*>$", 1))))
    def lines_of(box: Column) -> Column:
        inner = F.regexp_extract(box, r"(?is)^<div[^>]*>(.*?)</div\s*>", 1)
        return F.transform(F.split(inner, r"(?i)<br\s*/?>", -1), html_text)

    found = F.regexp_extract_all(F.col("content"), F.lit(box_pattern), 0)
    boxes = (pages.select(*labels, texts.alias("details"), found.alias("found"))
             .select(*labels, "details", F.transform("found", lambda box: F.get(lines_of(box), 0)).alias("stages"),
                     F.posexplode("found").alias("i", "box")))
    lines = lines_of(F.col("box"))
    image = F.regexp_extract(F.col("box"), r"(?is)(<img\b[^>]*>)\s*$", 1)
    stem = F.regexp_extract(attribute(image, "src"), r"([^/]+?)(?:\.[A-Za-z0-9]+)?$", 1)
    stage = F.get(lines, 0)
    same_stage = F.filter("details", lambda d: d["label"] == stage)
    turn = F.size(F.filter(F.slice("stages", F.lit(1), F.col("i")), lambda earlier: earlier == stage))
    return boxes.select(
        *labels, stage.alias("stage"), F.nullif(F.get(lines, 1), F.lit("")).alias("stage_title"),
        F.nullif(F.get(lines, 2), F.lit("")).alias("stage_date"),
        attribute("box", "class").alias("div_class"), F.nullif(stem, F.lit("")).alias("after_status"),
        F.coalesce(F.get(same_stage, turn), F.get(same_stage, 0))["text"].alias("stage_text"))


VIDEO_COLUMNS = ["date", "time", "program", "video_link", "chamber", "leg_id"]
HOUSE_VIDEO_SCHEMA = "array<struct<date:string,time:string,name:string,EventUrl:string>>"


def read_hearing_videos(house_docs: DataFrame, senate_pages: DataFrame) -> DataFrame:
    """Archived hearing videos of both chambers as ``(date, time, program, video_link, chamber, leg_id)``.

    House documents are JSON arrays of ``{date, time, name, EventUrl}``;
    Senate pages list videos in their first table, with cells date,
    programme and link, and no time.  Both inputs carry ``leg_id``.  The
    House site also archives joint committees: a House document may carry a
    ``chamber`` label (``House`` when it has none).
    """
    chamber = F.col("chamber") if "chamber" in house_docs.columns else F.lit("House")
    house = (house_docs.select("leg_id", chamber.alias("chamber"), F.inline(F.from_json("content", HOUSE_VIDEO_SCHEMA)))
             .select("date", "time", F.col("name").alias("program"), F.col("EventUrl").alias("video_link"),
                     "chamber", "leg_id"))
    rows = senate_pages.select("url", "leg_id", F.explode(_rows_of_first_table(F.col("content"))).alias("tr"))
    cells = rows.where(~F.col("tr").rlike(r"(?i)<th\b")).withColumn("cells", _cells(F.col("tr")))
    senate = cells.where(F.size("cells") >= 3).select(
        html_text(F.get(F.col("cells"), 0)).alias("date"), F.lit(None).cast("string").alias("time"),
        html_text(F.get(F.col("cells"), 1)).alias("program"),
        absolute_url(F.col("url"), F.get(F.transform(_hrefs(F.get(F.col("cells"), 2)), decode_entities), 0))
        .alias("video_link"),
        F.lit("Senate").alias("chamber"), "leg_id")
    return house.unionByName(senate)


def read_committee_rosters(pages: DataFrame, table_index: int = 6) -> DataFrame:
    """Committee members from the seventh table of each committee's membership page.

    Tables are counted in page order, nested ones included.  After its header
    row, each row holds position, member, start and end.
    ``Chair:`` loses its colon and a blank position is ``Member``; names are
    trimmed and otherwise kept as written.  Returns
    ``(…labels, position, member, start_date, end_date)``.
    """
    labels = _labels(pages)
    table = F.coalesce(nth_table("content", table_index), F.lit(""))
    rows = pages.select(*labels, F.posexplode(elements(table, "tr")).alias("i", "tr"))
    cells = rows.where(F.col("i") > 0).withColumn("cells", _cells(F.col("tr")))
    position = F.regexp_replace(html_text(F.get(F.col("cells"), 0)), r":\s*$", "")
    name = decode_entities(F.regexp_replace(F.get(F.col("cells"), 1), r"<[^>]*>", ""))
    return cells.where(F.size("cells") >= 2).select(
        *labels, F.coalesce(F.nullif(F.trim(position), F.lit("")), F.lit("Member")).alias("position"),
        F.regexp_replace(name, r"^\s+|\s+$", "").alias("member"),
        html_text(F.get(F.col("cells"), 2)).alias("start_date"), html_text(F.get(F.col("cells"), 3)).alias("end_date"))


HOUSE_MEMBERS_SCHEMA = "array<struct<id:string,member_name:string,link:string>>"


def read_member_index(senate_pages: DataFrame, house_pages: DataFrame) -> DataFrame:
    """Members' page links and districts from the two members index pages.

    Senators come from ``div.mempicdiv`` blocks (the link, and the image's
    ``alt`` as the name; the district is the number at the end of the
    link).  Representatives come from the JSON list in the ``:members``
    attribute of ``<get-members>``.  Returns ``(Name, page_url, District)``
    with districts ``SD-n`` and ``HD-n``.
    """
    blocks = senate_pages.select("url", F.explode(elements("content", "div", r"class\s*=\s*\"mempicdiv\"")).alias("d"))
    href = attribute(F.regexp_extract(F.col("d"), r"(?is)(<a\b[^>]*>)", 1), "href")
    alt = attribute(F.regexp_extract(F.col("d"), r"(?is)(<img\b[^>]*>)", 1), "alt")
    link = absolute_url(F.col("url"), href)
    senate = blocks.select(F.trim(alt).alias("Name"), link.alias("page_url"),
                           F.concat(F.lit("SD-"), F.regexp_extract(link, r"(\d+)(?:\.php)?$", 1)).alias("District"))
    members = F.regexp_extract(F.col("content"), r"""(?is)<get-members\b[^>]*:members\s*=\s*'([^']*)'""", 1)
    house = (house_pages.select("url", F.inline(F.from_json(decode_entities(members), HOUSE_MEMBERS_SCHEMA)))
             .select(F.col("member_name").alias("Name"), absolute_url(F.col("url"), "link").alias("page_url"),
                     F.concat(F.lit("HD-"), F.col("id")).alias("District")))
    return senate.unionByName(house)


def _lines(markup: Column) -> Column:
    """Non-blank trimmed text lines of markup whose lines are broken by ``<br>`` or block tags."""
    broken = F.regexp_replace(markup, r"(?i)<br\s*/?>|</(p|div|li|tr)\s*>", "\n")
    return F.filter(F.transform(F.split(broken, "\n", -1), html_text), lambda x: x != "")


OFFICE_MARKERS = [("phone", "(TEL)"), ("fax", "(FAX)"), ("toll_free", "(TOLL-FREE)")]


def read_senate_offices(pages: DataFrame) -> DataFrame:
    """Offices on senators' pages: one per non-empty cell of the ``div#mem_addrs`` table.

    The first office is ``Capitol`` and the rest ``District``.  A line is a
    telephone, fax or toll-free number when it, or the line after it,
    carries ``(TEL)``, ``(FAX)`` or ``(TOLL-FREE)``; the last such line of
    each kind wins, and lines that are only a marker are skipped.  Other
    lines form the address.  Returns ``(…labels, office_number, type,
    address_lines, phone, fax, toll_free)``.
    """
    labels = _labels(pages)
    block = F.regexp_extract(F.col("content"), r"(?is)<div\b[^>]*\bid\s*=\s*\"mem_addrs\"[^>]*>(.*)$", 1)
    cells = F.filter(F.transform(_cells(F.coalesce(F.get(elements(block, "table", "", 1), 0), F.lit(""))), _lines),
                     lambda ls: F.size(ls) > 0)
    offices = pages.select(*labels, F.posexplode(cells).alias("office_number", "lines"))
    lines = F.col("lines")

    def kind(line: Column, i: Column) -> Column:
        nxt = F.coalesce(F.get(lines, i + 1), line)
        out = F.when(line.isin(*[m for _, m in OFFICE_MARKERS]), F.lit("marker"))
        for name, marker in OFFICE_MARKERS:
            out = out.when(line.contains(marker) | nxt.contains(marker), F.lit(name))
        return out.otherwise(F.lit("address"))

    typed = F.transform(lines, lambda line, i: F.struct(line.alias("line"), kind(line, i).alias("kind")))

    def last_of(name: str, marker: str) -> Column:
        hits = F.filter(typed, lambda t: t["kind"] == name)
        return F.when(F.size(hits) > 0, F.trim(F.replace(F.element_at(hits, -1)["line"], F.lit(marker), F.lit(""))))

    address = F.array_join(F.transform(F.filter(typed, lambda t: t["kind"] == "address"), lambda t: t["line"]), "\n")
    return offices.select(
        *labels, F.col("office_number").cast("bigint").alias("office_number"),
        F.when(F.col("office_number") == 0, "Capitol").otherwise("District").alias("type"),
        address.alias("address_lines"), *[last_of(name, marker).alias(name) for name, marker in OFFICE_MARKERS])


def read_house_offices(pages: DataFrame) -> DataFrame:
    """Offices on representatives' pages, from the address block under ``section.grid-container``.

    An office starts at each ``Capitol Address`` or ``District Address``
    line; a ``(ddd) ddd-dddd`` line is its phone (the last one wins) and
    other lines its address.  Offices without address lines are dropped.
    Returns ``(…labels, office_number, type, address_lines, phone)``.
    """
    labels = _labels(pages)
    section = F.regexp_extract(F.col("content"), r"(?is)<section\b[^>]*class\s*=\s*\"[^\"]*grid-container[^\"]*\"[^>]*>(.*?)</section\s*>", 1)
    lines = _lines(section)

    def heading(x: Column) -> Column:
        return x.contains("Capitol Address") | x.contains("District Address")

    numbered = F.transform(lines, lambda x, i: F.struct(
        x.alias("line"), heading(x).alias("heading"),
        F.size(F.filter(F.slice(lines, 1, i + 1), heading)).alias("block")))
    per_page = pages.select(*labels, numbered.alias("n"))
    blocks = per_page.select(*labels, "n", F.explode(F.sequence(F.lit(1), F.greatest(
        F.size(F.filter(F.col("n"), lambda t: t["heading"])), F.lit(0)))).alias("office_number"))
    mine = F.filter(F.col("n"), lambda t: t["block"] == F.col("office_number"))
    head = F.get(F.filter(mine, lambda t: t["heading"]), 0)["line"]
    body = F.filter(mine, lambda t: ~t["heading"])
    phones = F.filter(body, lambda t: t["line"].rlike(r"^\(\d{3}\)\s\d{3}-\d{4}"))
    address = F.array_join(F.transform(F.filter(body, lambda t: ~t["line"].rlike(r"^\(\d{3}\)\s\d{3}-\d{4}")),
                                       lambda t: t["line"]), "\n")
    return (blocks.select(*labels, F.col("office_number").cast("bigint").alias("office_number"),
                          F.when(head.contains("Capitol Address"), "Capitol").otherwise("District").alias("type"),
                          address.alias("address_lines"),
                          F.when(F.size(phones) > 0, F.element_at(phones, -1)["line"]).alias("phone"))
            .where(F.col("address_lines") != ""))
