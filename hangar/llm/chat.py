"""Format conversations with typed content parts for training, and read them back.

A turn is a list of parts: text, image, audio or document. A visitor turns every part into text:
text parts are escaped, the others become an ordered placeholder, with the attachment they refer to
and the number of tokens they take once a model expands them recorded beside the text. A formatted
turn is ``<|turn|>role<|text|>content<|end|>``; the content of a turn to learn from begins with
``<|loss|>`` instead. A conversation is the concatenation of its turns, one row each, so that one of
any length never has to fit into one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
#: Tokens after expansion: an image has some for each tile, audio for each second, documents for each page.
TILE, TILE_TOKENS, SECOND_TOKENS, PAGE_TOKENS = 336, 144, 25, 600


def escape(text: Column) -> Column:
    r"""Text in which ``<|`` cannot occur: backslashes are doubled and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


class PartVisitor:
    """What each kind of part becomes: (formatted text, expanded tokens or null for plain text)."""

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast("long")

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        tiles = [F.greatest(F.ceil(F.coalesce(part[side], F.lit(1)) / TILE), F.lit(1)) for side in ("width", "height")]
        return F.lit("<|image|>"), (tiles[0] * tiles[1] * TILE_TOKENS).cast("long")

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * SECOND_TOKENS).cast("long")

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), (F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS).cast("long")

    def visit(self, part: Column) -> Column:
        """A struct (formatted, kind, ref, tokens); parts of an unknown or null kind count as text."""
        text, tokens = self.visit_text(part)
        for kind in ("image", "audio", "document"):
            formatted, expanded = getattr(self, f"visit_{kind}")(part)
            text = F.when(part["kind"] == kind, formatted).otherwise(text)
            tokens = F.when(part["kind"] == kind, expanded).otherwise(tokens)
        return F.struct(text.alias("formatted"), part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def text_parts(text: Column) -> Column:
    """A turn's parts when all it has is a text."""
    return F.array(F.from_json(F.lit("{}"), PART[7:-1].replace(":", " ")).withField("kind", F.lit("text")).withField("text", text))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None, learn_from: str = "assistant") -> DataFrame:
    """One row for each row of ``turns`` (conv_id, turn, role, parts): the formatted turn.

    Returns (conv_id, turn, formatted, loss_start, loss_length, attachments). The loss columns are
    the characters of ``formatted`` to learn from, null for other roles. ``attachments`` lists the
    non-text parts in order (position among them, kind, ref, tokens). Null roles and parts are
    empty; repeated rows stay. Other columns are left out.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    learnt = F.col("role") == learn_from
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.when(learnt, F.lit("<|loss|>")).otherwise(F.lit("<|text|>")))
    content = F.array_join(F.transform("parts", lambda p: p["formatted"]), "")
    attached = F.transform(F.filter("parts", lambda p: p["tokens"].isNotNull()), lambda p, i: F.struct(
        i.alias("position"), p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    return rows.select(
        "conv_id", "turn", F.concat(head, content, F.lit("<|end|>")).alias("formatted"),
        F.when(learnt, F.char_length(head)).alias("loss_start"), F.when(learnt, F.char_length(content)).alias("loss_length"),
        attached.alias("attachments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, learnt, formatted_chars) from formatted turns alone.

    ``learnt`` is the text under the loss mask, null without one. Placeholders stay in the text.
    """
    turn = r"(?s)^<\|turn\|>(.*?)<\|(?:text|loss)\|>(.*)<\|end\|>$"
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select(
        "conv_id", "turn", unescape(F.regexp_extract("formatted", turn, 1)).alias("role"),
        unescape(F.regexp_extract("formatted", turn, 2)).alias("text"), unescape(masked).alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`read_turns`, hashed turn by turn.

    Turns come in the order of ``turn`` (nulls first), then role and text. Rows stream through, so
    the longest conversation takes no more memory than one turn. Turns without a conv_id are one
    conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close() -> None:
            if current:
                conv, n, every, chars, loss, size = current
                done.append((conv, n, every.hexdigest(), chars, loss.hexdigest(), size))

        for batch in batches:
            for row in batch.to_pylist():
                if not current or current[0] != row["conv_id"]:
                    close()
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{row['role']}\n{row['text']}\n".encode())
                current[3] += len(row["learnt"] or "")
                current[4].update((row["learnt"] or "").encode())
                current[5] += row["formatted_chars"]
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
                done = []
        close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = turns.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, DIGESTS)

