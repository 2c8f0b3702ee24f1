"""The raw product metadata dump: lines -> records -> tagged lines.

The dump arrives as one row per text line (file, line_no, bytes).  A record
starts at a line beginning with ``Id:`` and runs to the line before the
next one of the same file.  Inside a record, a ``categories: k`` field
makes the next k lines category path lines and a ``reviews: ...
downloaded: d`` field makes the next d lines review lines; such consumed
lines are not fields, even when they hold a colon.

Everything is decided per line, never by gathering a file or a record in
one place:

1. the few "control" lines (Id lines and categories/reviews fields) learn
   their record with a block-wise forward fill, and each record's control
   lines are folded in order to find which ones are live (a control line
   inside an earlier live block is consumed, not live);
2. a second forward fill over all lines carries the latest event (record
   start or live control line) to every line, which tells its record, its
   record id and whether it is a path or a review line.

Each record's fields then come from one partially aggregated groupBy, and
review lines become review rows without any join, so a record with
millions of review lines is spread over as many tasks as its lines fill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.fill import BLOCK, fill_forward, spans_of, with_block

# Default number of consecutive lines of a file handled by one window partition.
DEFAULT_BLOCK_LINES = 1 << 16

# A similar-list entry: a run of exactly ten letters, digits or underscores (combining marks end a run).
SIMILAR_WORD = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]{10}(?![\p{L}\p{N}_])"
# A category path node: '|', a shortest non-empty name, optional blanks, '[digits]'.
PATH_NODE = r"\|([^|]+?)\s*\[([0-9]+)\]"


def decode_lines(meta_dump: DataFrame) -> DataFrame:
    """Decode each line as UTF-8 (invalid bytes become U+FFFD) and drop one trailing CR."""
    raw = F.col("_raw")
    text = F.when(raw.endswith("\r"), F.expr("substring(_raw, 1, char_length(_raw) - 1)")).otherwise(raw)
    return (meta_dump.select("file", "line_no", F.make_valid_utf8(F.col("line").cast("string")).alias("_raw"))
            .select("file", "line_no", text.alias("text")))


# White space as the format means it: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"


def _strip_leading(c) -> F.Column:
    return F.ltrim(c, F.lit(WHITE))


def _strip(c) -> F.Column:
    return F.trim(c, F.lit(WHITE))


def classify(lines: DataFrame) -> DataFrame:
    """Per-line facts that need no context: Id line, field key and value, control kind."""
    text = F.col("text")
    has_colon = F.instr(text, ":") > 0
    key = F.when(has_colon, _strip_leading(F.substring_index(text, ":", 1)))
    value = F.when(has_colon, _strip_leading(F.expr("substr(text, instr(text, ':') + 1)")))
    is_id = text.startswith("Id:")
    rec_id = F.when(is_id, F.expr("try_cast(regexp_replace(substr(text, 4), '\\\\s', '') AS BIGINT)"))
    cat_count = F.expr("try_cast(regexp_replace(value, '^\\\\s+|\\\\s+$', '') AS INT)")
    downloaded = F.coalesce(
        F.when(F.instr(F.col("value"), "downloaded:") > 0,
               F.expr("try_cast(regexp_extract(substr(value, instr(value, 'downloaded:') + 11),"
                      " '^ *([0-9]+)', 1) AS INT)")),
        F.lit(0))
    stripped = _strip(text)
    return (lines.select("file", "line_no", "text", key.alias("key"), value.alias("value"),
                         is_id.alias("is_id"), rec_id.alias("rec_id"),
                         (_strip_leading(text).startswith("reviews:") | (stripped == "discontinued product"))
                         .alias("terminates"),
                         (stripped == "discontinued product").alias("discontinued"))
            .withColumn("ctrl_kind", F.when(F.col("key") == "categories", F.lit("C"))
                        .when(F.col("key") == "reviews", F.lit("R")))
            .withColumn("ctrl_count", F.when(F.col("ctrl_kind") == "C", cat_count)
                        .when(F.col("ctrl_kind") == "R", downloaded)))


def _maybe_marks(decoded: DataFrame) -> DataFrame:
    """Lines that can be record starts or control fields, found with cheap substring tests
    before the full classification runs on them."""
    text = F.col("text")
    return decoded.where(text.startswith("Id:") | text.contains("categories") | text.contains("reviews"))


def _live_controls(decoded: DataFrame, spans: DataFrame, block_size: int) -> DataFrame:
    """Live control lines as events: (file, block, line_no, ev)."""
    marks = (with_block(classify(_maybe_marks(decoded)), "line_no", block_size)
             .where(F.col("is_id") | F.col("ctrl_kind").isNotNull())
             .select("file", BLOCK, "line_no", "is_id", "rec_id", "ctrl_kind", "ctrl_count"))
    starts = marks.where("is_id").select(
        "file", BLOCK, "line_no", F.struct(F.col("line_no").alias("record_line"), "rec_id").alias("rec"))
    ctrls = fill_forward(marks.where(F.col("ctrl_kind").isNotNull() & ~F.col("is_id")), starts,
                         ["file"], "line_no", "rec", "rec", block_size, spans)
    ctrls = ctrls.where(F.col("rec").isNotNull())
    # Fold each record's control lines in order: a control line is live unless an
    # earlier live one's block of lines covers it.  Records hold a few of them.
    per_record = ctrls.groupBy("file", F.col("rec.record_line").alias("record_line")).agg(
        F.first("rec.rec_id").alias("rec_id"),
        F.array_sort(F.collect_list(F.struct(
            F.col("line_no").alias("pos"), F.col("ctrl_kind").alias("kind"),
            F.coalesce(F.col("ctrl_count"), F.lit(-1)).alias("n")))).alias("ctrls"))
    folded = F.expr("""
        aggregate(ctrls,
                  named_struct('end', CAST(-1 AS BIGINT), 'paths', 0,
                               'live', CAST(array() AS array<struct<pos:bigint,kind:string,n:int,paths:int>>)),
                  (s, c) -> IF(c.n >= 0 AND c.pos > s.end,
                               named_struct('end', c.pos + c.n, 'paths', s.paths + IF(c.kind = 'C', c.n, 0),
                                            'live', array_append(s.live, named_struct(
                                                'pos', c.pos, 'kind', c.kind, 'n', c.n, 'paths', s.paths))),
                               s),
                  s -> s.live)""")
    live = per_record.select("file", "record_line", "rec_id", F.explode(folded).alias("c"))
    return with_block(live.select(
        "file", F.col("c.pos").alias("line_no"),
        F.struct(F.col("c.pos").alias("pos"), F.col("record_line"), F.col("rec_id"),
                 F.col("c.kind").alias("kind"), (F.col("c.pos") + F.col("c.n")).cast("long").alias("end"),
                 F.col("c.paths").alias("paths"))
        .alias("ev")), "line_no", block_size)


@dataclass
class Dump:
    """A parsed dump: every line tagged with its record and role."""

    lines: DataFrame
    """file, line_no, text, key, value, terminates, discontinued, record_line, rec_id, role, role_pos"""

    @property
    def spark(self):
        return self.lines.sparkSession


def parse_dump(meta_dump: DataFrame, block_size: int = DEFAULT_BLOCK_LINES) -> Dump:
    """Tag every dump line with its record and its role (field, path or review line)."""
    decoded = decode_lines(meta_dump)
    lines = with_block(classify(decoded), "line_no", block_size)
    spans = spans_of(with_block(meta_dump.select("file", "line_no"), "line_no", block_size), ["file"])
    starts = with_block(classify(decoded.where(F.col("text").startswith("Id:"))), "line_no", block_size).select(
        "file", BLOCK, "line_no",
        F.struct(F.col("line_no").alias("pos"), F.col("line_no").alias("record_line"), F.col("rec_id"),
                 F.lit(None).cast("string").alias("kind"), F.col("line_no").alias("end"), F.lit(0).alias("paths"))
        .alias("ev"))
    events = starts.unionByName(_live_controls(decoded, spans, block_size))
    tagged = fill_forward(lines, events, ["file"], "line_no", "ev", "ev", block_size, spans)
    in_block = (F.col("line_no") > F.col("ev.pos")) & (F.col("line_no") <= F.col("ev.end"))
    role = F.when(F.col("ev.kind").isNotNull() & in_block, F.col("ev.kind")).otherwise(
        F.when(F.col("key").isNotNull(), F.lit("F")))
    # Rows repeating a (file, line_no) are copies of one line: keep one.  The
    # window reuses the fill's (file, block) partitioning and line order.
    copy_no = F.row_number().over(Window.partitionBy("file", BLOCK, "line_no").orderBy("line_no"))
    tagged = (tagged.where(F.col("ev").isNotNull())
              .withColumn("_copy", copy_no).where(F.col("_copy") == 1)
              .select("file", "line_no", "text", "key", "value", "terminates", "discontinued",
                      F.col("ev.record_line").alias("record_line"), F.col("ev.rec_id").alias("rec_id"),
                      role.alias("role"),
                      # A path line's number counts those of the record's earlier categories fields too.
                      (F.col("line_no") - F.col("ev.pos") + F.col("ev.paths")).alias("role_pos")))
    return Dump(tagged)


def _field(key: str) -> F.Column:
    """The value of the record's last field line with this key (NULL when absent)."""
    return F.max(F.when((F.col("role") == "F") & (F.col("key") == key),
                        F.struct("line_no", "value"))).getField("value")


def records(dump: Dump) -> DataFrame:
    """One row per record: position, id, size, termination and its fields.

    A single groupBy with partial aggregation: a record's lines are reduced
    where they lie, so even a record of millions of lines costs one small
    row per task before the shuffle.
    """
    return dump.lines.groupBy("file", "record_line").agg(
        F.max("rec_id").alias("id"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.max(F.col("terminates").cast("int")).cast("boolean").alias("terminated"),
        F.max(F.col("discontinued").cast("int")).cast("boolean").alias("discontinued"),
        # The product's id: the record's, unless a later field gives another.
        F.regexp_replace(_field("Id"), r"\s", "").try_cast("long").alias("product_id"),
        _field("ASIN").alias("asin"),
        _field("title").alias("title"),
        _field("group").alias("grupo"),
        _field("salesrank").alias("salesrank_text"),
        _field("similar").alias("similar"),
    )


def read_dump(dump: Dump) -> DataFrame:
    """One row per record with its decoded text (lines joined by a line feed).

    This is the only job that assembles a whole record; the extraction
    jobs work on tagged lines instead.
    """
    per = dump.lines.groupBy("file", "record_line").agg(
        F.max("rec_id").alias("id"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
    return per.select("file", "record_line", "id", "n_lines",
                      F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("text"))


def quarantine_unterminated_records(recs: DataFrame) -> DataFrame:
    """Records with neither a reviews line nor a discontinued line; a load ignores them."""
    return recs.where(~F.col("terminated")).select("file", "record_line", "id", "n_lines")


def extract_products(recs: DataFrame) -> DataFrame:
    """One product row per terminated record; a discontinued record gives active = false."""
    return recs.where("terminated").select(
        F.col("product_id").alias("id"), "asin", "title", "grupo",
        F.col("salesrank_text").cast("int").alias("salesrank"),
        (~F.col("discontinued")).alias("active"))


def flag_discontinued(recs: DataFrame) -> DataFrame:
    """The dump's discontinued products: id and ASIN."""
    return recs.where(F.col("terminated") & F.col("discontinued")).select(F.col("product_id").alias("id"), "asin")


def similar_occurrences(recs: DataFrame) -> DataFrame:
    """Every similar-list entry of terminated records with its position (file, line, word)."""
    words = F.regexp_extract_all(F.col("similar"), F.lit(SIMILAR_WORD), 0)
    return (recs.where(F.col("terminated") & F.col("similar").isNotNull())
            .select("file", "record_line", F.col("id").alias("id_product"),
                    F.posexplode(words).alias("word_pos", "asin_similar")))


def extract_similar(recs: DataFrame) -> DataFrame:
    """Distinct directed links (id_product, asin_similar) named on similar lines."""
    return similar_occurrences(recs).select("id_product", "asin_similar").distinct()


def path_lines(dump: Dump, recs: DataFrame) -> DataFrame:
    """Category path lines of terminated records, with their path number."""
    done = recs.where("terminated").select("file", "record_line")
    return (dump.lines.where(F.col("role") == "C")
            .join(done, ["file", "record_line"], "left_semi")
            .select("file", "record_line", "line_no", F.col("rec_id").alias("id_product"),
                    F.col("role_pos").cast("int").alias("path_no"),
                    F.regexp_extract_all("text", F.lit(PATH_NODE), 1).alias("names"),
                    F.regexp_extract_all("text", F.lit(PATH_NODE), 2).alias("ids")))


def category_nodes(paths: DataFrame) -> DataFrame:
    """One row per matched name[id] node of every path line, with line_no kept for ordering."""
    return (paths.select("file", "record_line", "line_no", "id_product", "path_no",
                         F.posexplode(F.arrays_zip("names", "ids")).alias("p", "node"))
            .select("file", "record_line", "line_no", "id_product", "path_no",
                    (F.col("p") + 1).cast("int").alias("depth"),
                    F.col("node.ids").cast("long").alias("id_category"),
                    F.col("node.names").alias("nome")))


def extract_category_paths(nodes: DataFrame) -> DataFrame:
    return nodes.select("file", "record_line", "id_product", "path_no", "depth", "id_category", "nome")


def build_categories(nodes: DataFrame) -> DataFrame:
    """One row per category id with the name of its first occurrence in dump order."""
    return nodes.groupBy(F.col("id_category").alias("id")).agg(
        F.min_by("nome", F.struct("file", "line_no", "depth")).alias("nome"))


def build_category_product(nodes: DataFrame) -> DataFrame:
    """Distinct (product, category) links over every node of every path."""
    return nodes.select("id_product", "id_category").distinct()


def hierarchy_occurrences(paths: DataFrame) -> DataFrame:
    """Every adjacent (child, parent) pair of every path line, with its position."""
    ids = F.col("ids")
    pairs = F.transform(F.sequence(F.lit(2), F.greatest(F.size(ids), F.lit(1))),
                        lambda i: F.struct(i.alias("depth"),
                                           F.get(ids, i - 1).cast("long").alias("child"),
                                           F.get(ids, i - 2).cast("long").alias("parent")))
    return (paths.where(F.size(ids) >= 2)
            .select("file", "line_no", F.explode(pairs).alias("e"))
            .select("file", "line_no", "e.depth", "e.child", "e.parent"))


def build_category_hierarchy(paths: DataFrame) -> DataFrame:
    """Child -> parent from adjacent nodes; each child keeps the parent it was last seen with."""
    return hierarchy_occurrences(paths).groupBy(F.col("child").alias("id_category")).agg(
        F.max_by("parent", F.struct("file", "line_no", "depth")).alias("id_category_pai"))


def review_lines(dump: Dump) -> DataFrame:
    """Review rows with their position; lines with fewer than nine tokens give nothing.

    A review line only exists inside a live ``reviews:`` block, so its
    record is terminated by definition and no join is needed.
    """
    tokens = F.split(F.regexp_replace("text", r"^\s+|\s+$", ""), r"\s+")
    return (dump.lines.where(F.col("role") == "R")
            .select("file", "line_no", F.col("rec_id").alias("id_product"), tokens.alias("t"))
            .where(F.size("t") >= 9)
            .select("file", "line_no", "id_product",
                    F.to_date(F.get("t", 0), "yyyy-M-d").alias("data"),
                    F.get("t", 2).alias("id_custumer"),
                    F.get("t", 4).cast("int").alias("rating"),
                    F.get("t", 6).cast("int").alias("votes"),
                    F.get("t", 8).cast("int").alias("helpful")))


REVIEW_FIELDS = ["id_product", "data", "id_custumer", "rating", "votes", "helpful"]


def extract_reviews(dump: Dump) -> DataFrame:
    return review_lines(dump).select(*REVIEW_FIELDS)



def dump_file_summary(meta_dump: DataFrame, dump: Dump, recs: DataFrame) -> DataFrame:
    """Per dump file: lines, records, loadable and quarantined records, discontinued ones and review rows.

    A monitoring view of a load: every figure is a per-file partial
    aggregate, joined on the file name (one row per file).
    """
    lines = meta_dump.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    per_record = recs.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("terminated"), 1)).alias("loadable"),
        F.count(F.when(~F.col("terminated"), 1)).alias("quarantined"),
        F.count(F.when(F.col("terminated") & F.col("discontinued"), 1)).alias("discontinued"))
    reviews = review_lines(dump).groupBy("file").agg(F.count(F.lit(1)).alias("reviews"))
    return (lines.join(per_record, "file", "left").join(reviews, "file", "left")
            .select("file", "lines",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("records", "loadable", "quarantined", "discontinued", "reviews")]))


def read_dump_text(spark, path: str) -> DataFrame:
    """Read dump text files (plain or gzipped) into rows of (file, line_no, line bytes).

    Lines are split on line feeds only, so a carriage return stays at the
    end of its line and invalid bytes pass through untouched, as in the
    stored line table.  Line numbers are exact and need no per-file task:
    each input split counts its rows (one small row per split), splits are
    ordered by their start offset within the file, and a line's number is
    the rows of earlier splits plus its position in its own split.
    A gzipped file is read by one task, as gzip cannot be split.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_name").alias("file"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").cast("binary").alias("line")))
    splits = raw.groupBy("_path", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (raw.join(offsets, ["_path", "_start"])
            .select("file", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long").alias("line_no"),
                    "line"))
