"""Column expressions that read the text header of a scan member.

A scan file starts with ``key=value`` text lines and ends its header with the
first line that contains ``end_header``; a binary payload follows.  Reading
rules:

* lines are split at LF only, so a CR before the LF stays in the value;
* the value is the text between the first and the second ``=`` of a line
  (to the line end when there is only one ``=``);
* parsing starts from ``row='0'`` and ``column='0'`` and a later key replaces
  an earlier one;
* a header is unreadable when there is no ``end_header`` line or an earlier
  line holds no ``=``; it is bad text when those lines are not valid UTF-8.

Positions are found on the ISO-8859-1 decoding of the content, which maps each
byte to one character, so they are byte offsets into the binary column.  Only
the header bytes are decoded as UTF-8.  All work stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_MARK = "end_header"


def with_header_fields(df: DataFrame, content: str = "content", keys: tuple[str, ...] = (), map_column: str | None = None) -> DataFrame:
    """Add ``header_status`` and one column per requested key (``hdr_<key>``).

    ``header_status`` is ``ok``, ``unreadable`` (empty, no end mark, a line
    without '=') or ``bad_text``.  Successive projections let the end-mark search
    and the line split run once per row however many keys are read.  With
    ``map_column`` the whole header is added as a ``map<string,string>`` too.
    """
    c = F.col(content)
    pos = F.coalesce(F.instr(F.decode(c, "ISO-8859-1"), END_MARK), F.lit(0))
    staged = df.withColumn("_pos", pos)
    before = F.substring(c, F.lit(1), F.col("_pos") - 1)
    tail_len = F.length(F.substring_index(F.decode(before, "ISO-8859-1"), "\n", -1))
    staged = staged.withColumn(
        "_hdr", F.when(F.col("_pos") > 0, F.substring(c, F.lit(1), F.col("_pos") - 1 - tail_len))
    )
    # header bytes without their final LF, split into lines (ISO-8859-1 keeps bytes)
    body = F.substring(F.col("_hdr"), F.lit(1), F.length(F.col("_hdr")) - 1)
    staged = staged.withColumn(
        "_lines",
        F.when(F.length(F.col("_hdr")) > 0, F.split(F.decode(body, "ISO-8859-1"), "\n", -1))
        .otherwise(F.array().cast("array<string>")),
    )
    status = (
        F.when(c.isNull() | (F.length(c) == 0) | (F.col("_pos") == 0), F.lit("unreadable"))
        .when(~F.forall(F.col("_lines"), lambda line: F.instr(line, "=") > 0), F.lit("unreadable"))
        .when(~F.is_valid_utf8(F.col("_hdr").cast("string")), F.lit("bad_text"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.withColumn("header_status", status)
    text_lines = F.split(F.substring(F.col("_hdr").cast("string"), F.lit(1),
                                     F.length(F.col("_hdr").cast("string")) - 1), "\n", -1)
    staged = staged.withColumn(
        "_entries",
        F.when(
            (F.col("header_status") == "ok") & (F.length(F.col("_hdr")) > 0),
            F.transform(
                text_lines,
                lambda line: F.struct(
                    F.substring_index(line, "=", 1).alias("key"),
                    F.try_element_at(F.split(line, "=", -1), F.lit(2)).alias("value"),
                ),
            ),
        ),
    )
    def key_is(k):
        return lambda e: e["key"] == F.lit(k)

    for key in keys:
        hits = F.filter(F.col("_entries"), key_is(key))
        staged = staged.withColumn(
            f"hdr_{key}",
            F.when(F.col("header_status") == "ok", F.try_element_at(hits, F.lit(-1))["value"]),
        )
    if map_column:
        # fold the entries into a map: each entry replaces any earlier value of its key
        folded = F.aggregate(
            F.coalesce(F.col("_entries"), F.array().cast("array<struct<key:string,value:string>>")),
            F.create_map(F.lit("row"), F.lit("0"), F.lit("column"), F.lit("0")),
            lambda acc, e: F.map_concat(
                F.map_filter(acc, lambda k, _v: k != e["key"]), F.create_map(e["key"], e["value"])
            ),
        )
        staged = staged.withColumn(map_column, F.when(F.col("header_status") == "ok", folded))
    return staged.drop("_pos", "_hdr", "_lines", "_entries")
