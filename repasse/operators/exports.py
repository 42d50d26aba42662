"""Checks on raw export files: headers and line counts per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.functions.text import normalize_header_field, normalize_header_fields
from repasse.schema import EXPORT_FIELDS
from repasse.sources.export_lines import decode_lines, header_fields, split_fields
from repasse.storage import reliable_checkpoint


def normalize_export_headers(lines: DataFrame) -> DataFrame:
    """One row per file and header field: position, text and normalized name;
    ``valido`` is false for an empty name or one repeated in the file.

    Only line 1 of each file is read, so the work follows the number of
    files, and the check for repeats is an aggregation over one file's
    fields.  The outer explode gives the same rows here (a header line has
    at least one field) without the inferred non-empty filter that Spark
    would push, split expression and all, below the projection.
    """
    fields = header_fields(lines).select(
        "arquivo", F.posexplode_outer("campos").alias("pos", "cabecalho")
    )
    named = fields.select(
        "arquivo",
        (F.col("pos") + 1).cast("int").alias("posicao"),
        "cabecalho",
        F.coalesce(normalize_header_field("cabecalho"), F.lit("")).alias("nome_normalizado"),
    )
    repeats = named.groupBy("arquivo", "nome_normalizado").agg(F.count(F.lit(1)).alias("vezes"))
    return named.join(repeats, ["arquivo", "nome_normalizado"], "left").select(
        "arquivo",
        "posicao",
        "cabecalho",
        "nome_normalizado",
        ((F.col("nome_normalizado") != "") & (F.col("vezes") == 1)).alias("valido"),
    )


def _is_expected_header(fields: str) -> Column:
    """Whether a header line's fields, normalized, are exactly the nine expected names in order."""
    normalized = F.transform(normalize_header_fields(fields), lambda f: F.coalesce(f, F.lit("")))
    return F.coalesce(normalized == F.array(*[F.lit(c) for c in EXPORT_FIELDS]), F.lit(False))


def validate_export_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line and whether its fields, normalized,
    are exactly the nine expected names in order."""
    checked = header_fields(lines).select("arquivo", "cabecalho", _is_expected_header("campos").alias("aceito"))
    files = lines.select("arquivo").distinct()
    return files.join(checked, "arquivo", "left").select(
        "arquivo", "cabecalho", F.coalesce("aceito", F.lit(False)).alias("aceito")
    )


def export_file_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines, data lines, short and long data
    lines (fewer or more than nine fields), complete data lines and whether
    the header was accepted.  Counts are combined map-side, so a very large
    file is spread over many tasks, and every line is read once."""
    decoded = decode_lines(lines).select("arquivo", "linha", "texto", split_fields("texto").alias("campos"))
    is_header = F.col("linha") == 1
    blank = ~is_header & (F.col("texto") == "")
    data = ~is_header & (F.col("texto") != "")
    n_fields = F.size("campos")
    # The first nine fields all present and non-null.
    complete = F.size(F.filter(F.slice("campos", 1, len(EXPORT_FIELDS)), lambda f: f.isNotNull())) == len(
        EXPORT_FIELDS
    )
    counted = decoded.select(
        "arquivo",
        blank.alias("vazia"),
        data.alias("dado"),
        (data & (n_fields < 9)).alias("curta"),
        (data & (n_fields > 9)).alias("longa"),
        (data & complete).alias("completa"),
        F.when(is_header, _is_expected_header("campos")).alias("cabecalho_ok"),
    )

    def count_if(c: str):
        return F.count(F.when(F.col(c), F.lit(1)))

    return counted.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        count_if("vazia").alias("vazias"),
        count_if("dado").alias("dados"),
        count_if("curta").alias("curtas"),
        count_if("longa").alias("longas"),
        count_if("completa").alias("completas"),
        F.coalesce(F.max("cabecalho_ok"), F.lit(False)).alias("cabecalho_ok"),
    )


def overlapping_export_files(lines: DataFrame) -> DataFrame:
    """Pairs of files with equal lines: how many lines each has, how many they share, and that share.

    ``lines`` are parsed export lines.  Two are equal if all nine fields are, null
    and empty text alike; lines without any text are left out, and copies of a
    line count once.  A line found several times in both files is shared as often
    as in the one that has it less often.

    Lines that lie in the same files equally often are counted together before
    any pair of files is formed, so a lot delivered again makes one such group,
    however many lines it has.
    """
    texts = [F.coalesce(c, F.lit("")) for c in EXPORT_FIELDS]
    content = F.unhex(F.sha2(F.to_json(F.array(*texts)), 256)).alias("conteudo")
    found = (
        lines.select("arquivo", "linha", *EXPORT_FIELDS)
        .distinct()
        .where(F.concat(*texts) != "")
        .groupBy("arquivo", content)
        .agg(F.count(F.lit(1)).alias("vezes"))
    )
    found = reliable_checkpoint(found)
    sizes = found.groupBy("arquivo").agg(F.sum("vezes").alias("linhas"))
    in_same_files = (
        found.groupBy("conteudo")
        .agg(F.array_sort(F.collect_list(F.struct("arquivo", "vezes"))).alias("arquivos"))
        .where(F.size("arquivos") > 1)
        .groupBy("arquivos")
        .agg(F.count(F.lit(1)).alias("conteudos"))
    )
    first = in_same_files.select("arquivos", "conteudos", F.posexplode("arquivos").alias("pos", "a"))
    pairs = first.select("conteudos", "a", F.explode(F.expr("slice(arquivos, pos + 2, size(arquivos))")).alias("b"))
    shared = pairs.groupBy(F.col("a.arquivo").alias("arquivo_a"), F.col("b.arquivo").alias("arquivo_b")).agg(
        F.sum(F.least("a.vezes", "b.vezes") * F.col("conteudos")).alias("comuns")
    )
    of_a, of_b = (sizes.select(F.col("arquivo").alias(f"arquivo_{x}"), F.col("linhas").alias(f"linhas_{x}")) for x in "ab")
    return shared.join(of_a, "arquivo_a").join(of_b, "arquivo_b").select(
        "arquivo_a",
        "arquivo_b",
        "linhas_a",
        "linhas_b",
        "comuns",
        (F.col("comuns") / F.least("linhas_a", "linhas_b")).alias("parte"),
    )
