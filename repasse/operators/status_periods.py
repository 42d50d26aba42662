"""How long benefit statuses last, what late events changed about past months,
and months that were never paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.amounts import to_money
from repasse.functions.periods import is_valid_period, period_from_index, period_index, utc_day
from repasse.functions.text import is_usable_nis
from repasse.operators.cleaning import MONEY_SQL, dedup_lines
from repasse.operators.slices import in_slices, lower_median, with_previous
from repasse.operators.status import EVENT_ORDER, normalize_status
from repasse.schema import BLOCKING_STATUSES, LINE_KEY
from repasse.storage import reliable_checkpoint


def _month_index(ts: str) -> Column:
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_end_status_restated(events: DataFrame) -> DataFrame:
    """Social ids per month, status known at the end of the month and status known today.

    ``situacao_conhecida`` comes from the events that had arrived by the end of
    the month (null if none had), ``situacao_atual`` from all that took effect by
    then.  Every month from the first to the last event is there.

    An id's two statuses are looked at only in months in which one may change,
    one row each.  A change adds the id to one pair of statuses and takes it from
    another, and the changes are summed up over the months, so ids are never
    multiplied by the months in which nothing happened to them.
    """
    event = F.struct(*EVENT_ORDER, "situacao")
    happened, known = _month_index("ocorrido_em"), F.greatest(_month_index("ocorrido_em"), _month_index("recebido_em"))
    nothing = F.lit(None).cast("struct<ocorrido_em:timestamp,recebido_em:timestamp,evento_id:bigint,situacao:string>")

    def seen(month: Column, current: Column, at_the_time: Column) -> Column:
        return F.struct(month.alias("mes_idx"), current.alias("atual"), at_the_time.alias("conhecida"))

    in_time = F.array(seen(happened, event, event))
    late = F.array(seen(happened, event, nothing), seen(known, nothing, event))
    # The latest event wins, whatever the order or number of copies.
    changes = (
        normalize_status(events)
        .select("nis", F.inline(F.when(happened == known, in_time).otherwise(late)))
        .groupBy("nis", "mes_idx")
        .agg(F.max("atual").alias("atual"), F.max("conhecida").alias("conhecida"))
    )
    by_month = Window.partitionBy("nis").orderBy("mes_idx")
    pairs = changes.select(
        "mes_idx",
        F.lead("mes_idx").over(by_month).alias("ate"),
        F.max("conhecida").over(by_month)["situacao"].alias("situacao_conhecida"),
        F.max("atual").over(by_month)["situacao"].alias("situacao_atual"),
        F.when(F.col("atual").isNotNull(), F.col("mes_idx")).alias("ocorrencia"),
    )
    begins = F.struct("mes_idx", F.lit(1).alias("passo"))
    ends = F.struct(F.col("ate").alias("mes_idx"), F.lit(-1).alias("passo"))
    pair = ["situacao_conhecida", "situacao_atual"]
    # From here on, there is one row for each month and pair of statuses.
    steps = (
        pairs.select(*pair, "ocorrencia", F.inline(F.when(F.col("ate").isNull(), F.array(begins)).otherwise(F.array(begins, ends))))
        .groupBy(*pair, "mes_idx")
        .agg(F.sum("passo").alias("passo"), F.max("ocorrencia").alias("ocorrencia"))
    )
    of_pair = Window.partitionBy(*pair).orderBy("mes_idx")
    last_month = F.max("ocorrencia").over(Window.partitionBy())
    counts = steps.select(
        *pair,
        "mes_idx",
        last_month.alias("ultimo"),
        F.sum("passo").over(of_pair).alias("beneficiarios"),
        F.lead("mes_idx").over(of_pair).alias("proximo"),
    ).where((F.col("mes_idx") <= F.col("ultimo")) & (F.col("beneficiarios") > 0))
    until = F.least(F.col("proximo") - 1, F.col("ultimo"))
    return counts.select(F.explode(F.sequence("mes_idx", until)).alias("mes_idx"), *pair, "beneficiarios").select(
        period_from_index(F.col("mes_idx")).alias("mes"), *pair, "beneficiarios"
    )


def state_of_nis(clean_lines: DataFrame) -> DataFrame:
    """``nis, uf``: the state (trimmed, upper-cased) on most payment lines of each social id.

    Ties take the smaller text; copies of a line count once.
    """
    uf = F.upper(F.regexp_replace("uf", r"^\s+|\s+$", ""))
    lines = clean_lines.where(F.col("nis_favorecido").rlike(r"^[0-9]{11}\z")).select(
        F.col("nis_favorecido").cast("bigint").alias("nis"), uf.alias("uf"), *LINE_KEY
    )
    per_state = dedup_lines(lines).groupBy("nis", "uf").agg(F.count(F.lit(1)).alias("linhas"))
    most = F.min(F.struct(-F.col("linhas"), "uf"))
    return per_state.groupBy("nis").agg(most["uf"].alias("uf"))


def status_duration_by_state(events: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """How long benefits stay blocked, suspended or cancelled, by state of the social id.

    Successive events with one status are one episode.  It ends with the next
    event of another status; without one it is open.  Days may have fractions.

    The events stand sorted in slices, so an id with very many of them is spread
    over tasks.  Each event that begins an episode also ends the one before it.
    """
    key = ["nis"]
    sliced = in_slices(normalize_status(events).select("nis", *EVENT_ORDER, "situacao").distinct(), key, EVENT_ORDER)
    begun = with_previous(sliced, key, EVENT_ORDER, ["situacao"]).where(
        F.col("anterior").isNull() | (F.col("anterior.situacao") != F.col("situacao"))
    )
    begun = with_previous(begun.drop("anterior"), key, EVENT_ORDER, ["situacao", "ocorrido_em"])
    micros = F.unix_micros("ocorrido_em") - F.unix_micros("anterior.ocorrido_em")
    start = F.struct("situacao", F.lit(None).cast("bigint").alias("duracao"))
    end = F.struct(F.col("anterior.situacao").alias("situacao"), micros.alias("duracao"))
    facts = begun.select("nis", F.inline(F.when(F.col("anterior").isNull(), F.array(start)).otherwise(F.array(start, end))))
    facts = facts.where(F.col("situacao").isin(BLOCKING_STATUSES)).join(state_of_nis(clean_lines), "nis", "left")

    group, days = ["uf", "situacao"], F.col("duracao") / F.lit(86_400_000_000)
    facts = reliable_checkpoint(facts.groupBy(*group, "duracao").agg(F.count(F.lit(1)).alias("n")))
    ended = F.col("duracao").isNotNull()
    counts = facts.groupBy(*group).agg(
        F.sum(F.when(ended, F.col("n")).otherwise(0)).alias("encerrados"),
        F.sum(F.when(ended, -F.col("n")).otherwise(F.col("n"))).alias("abertos"),
        (F.sum(days * F.col("n")) / F.sum(F.when(ended, F.col("n")))).alias("media_dias"),
    )
    medians = lower_median(facts.where(ended), group, "duracao", "n")
    median_of = medians.select(*(F.col(c).alias(f"de_{c}") for c in group), days.alias("mediana_dias"))
    same_group = F.col("uf").eqNullSafe(F.col("de_uf")) & (F.col("situacao") == F.col("de_situacao"))
    return counts.join(median_of, same_group, "left").drop("de_uf", "de_situacao")


def _first_month_begun_since(ts: str) -> Column:
    """Number of the first month that begins (UTC) at or after an instant."""
    at_start = (F.dayofmonth(utc_day(ts)) == 1) & (F.unix_micros(ts) % F.lit(86_400_000_000) == 0)
    return F.when(at_start, _month_index(ts)).otherwise(_month_index(ts) + 1)


def unpaid_active_months(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Months inside a social id's span of payments that nobody paid although the benefit was active.

    A payment line pays its reference month unless its amount is negative.
    ``situacao`` is the status in effect when the month began, null before the
    first status event; blocked, suspended and cancelled months are left out.

    Payments and events are first folded to one row per id and month, so no id
    has more rows than there are months.
    """
    refunded = F.coalesce(to_money("valor_parcela") < 0, F.lit(False))
    paid = payments.where(is_usable_nis("nis_favorecido") & is_valid_period("mes_referencia") & ~refunded).select(
        F.col("nis_favorecido").cast("bigint").alias("nis"), period_index("mes_referencia").alias("mes_idx")
    )
    by_month = Window.partitionBy("nis").orderBy("mes_idx")
    gaps = (
        paid.distinct()
        .withColumn("proximo", F.lead("mes_idx").over(by_month))
        .where(F.col("proximo") > F.col("mes_idx") + 1)
        .select("nis", F.explode(F.sequence(F.col("mes_idx") + 1, F.col("proximo") - 1)).alias("mes_idx"), F.lit(True).alias("lacuna"))
    )
    latest = F.max(F.struct(*EVENT_ORDER, "situacao")).alias("evento")
    statuses = normalize_status(events).groupBy("nis", _first_month_begun_since("ocorrido_em").alias("mes_idx")).agg(latest)
    in_effect = gaps.unionByName(statuses, allowMissingColumns=True).select(
        "nis", "mes_idx", "lacuna", F.max("evento").over(by_month)["situacao"].alias("situacao")
    )
    active = ~F.coalesce(F.col("situacao").isin(BLOCKING_STATUSES), F.lit(False))
    return in_effect.where(F.col("lacuna") & active).select("nis", period_from_index(F.col("mes_idx")).alias("mes"), "situacao")


# Expected-result SQL (DuckDB) over ``benefit_status_events``, ``payments`` and, for
# durations, the cleaned table; see ``cleaning.with_clean``.

_EVENTS_SQL = """SELECT DISTINCT evento_id, nis, upper(regexp_replace(situacao, '^\\s+|\\s+$', '', 'g')) AS situacao,
    timezone('UTC', ocorrido_em) AS ocorrido_em, timezone('UTC', recebido_em) AS recebido_em
  FROM benefit_status_events"""

MONTH_END_STATUS_RESTATED_SQL = f"""WITH e AS ({_EVENTS_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(ocorrido_em)), date_trunc('month', max(ocorrido_em)),
    INTERVAL 1 MONTH)) AS mes FROM e),
s AS (SELECT m.mes, e.nis,
    arg_max(situacao, (ocorrido_em, recebido_em, evento_id)) AS situacao_atual,
    arg_max(situacao, (ocorrido_em, recebido_em, evento_id))
      FILTER (WHERE recebido_em < m.mes + INTERVAL 1 MONTH) AS situacao_conhecida
  FROM m JOIN e ON e.ocorrido_em < m.mes + INTERVAL 1 MONTH GROUP BY m.mes, e.nis)
SELECT strftime(mes, '%Y%m') AS mes, situacao_conhecida, situacao_atual, count(*) AS beneficiarios
FROM s GROUP BY ALL"""

STATUS_DURATION_BY_STATE_SQL = f"""WITH e AS ({_EVENTS_SQL}),
marked AS (SELECT *, lag(situacao) OVER w IS DISTINCT FROM situacao AS comeca FROM e
  WINDOW w AS (PARTITION BY nis ORDER BY ocorrido_em, recebido_em, evento_id)),
episodes AS (SELECT nis, situacao, lead(ocorrido_em) OVER w - ocorrido_em AS duracao FROM marked WHERE comeca
  WINDOW w AS (PARTITION BY nis ORDER BY ocorrido_em, recebido_em, evento_id)),
states AS (SELECT CAST(nis_favorecido AS BIGINT) AS nis, upper(regexp_replace(uf, '^\\s+|\\s+$', '', 'g')) AS uf, count(*) AS n
  FROM (SELECT DISTINCT * FROM clean_lines) l WHERE regexp_matches(nis_favorecido, '^[0-9]{{11}}$') GROUP BY 1, 2),
state AS (SELECT nis, uf FROM states QUALIFY row_number() OVER (PARTITION BY nis ORDER BY n DESC, uf) = 1),
days AS (SELECT uf, situacao, epoch_us(duracao) / 86400000000.0 AS dias FROM episodes LEFT JOIN state USING (nis)
  WHERE situacao IN ('BLOQUEADO', 'SUSPENSO', 'CANCELADO'))
SELECT uf, situacao, count(dias) AS encerrados, count(*) - count(dias) AS abertos, avg(dias) AS media_dias,
  quantile_disc(dias, 0.5) AS mediana_dias
FROM days GROUP BY uf, situacao"""

UNPAID_ACTIVE_MONTHS_SQL = f"""WITH e AS ({_EVENTS_SQL}),
paid AS (SELECT DISTINCT CAST(nis_favorecido AS BIGINT) AS nis, strptime(mes_referencia, '%Y%m') AS mes FROM payments
  WHERE regexp_matches(nis_favorecido, '^[0-9]{{11}}$') AND nis_favorecido <> '00000000000'
    AND regexp_matches(mes_referencia, '^[0-9]{{4}}(0[1-9]|1[0-2])$')
    AND coalesce(({MONEY_SQL.format(v="valor_parcela")}) >= 0, true)),
months AS (SELECT nis, unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH)) AS mes FROM paid GROUP BY nis),
gaps AS (SELECT nis, mes FROM months ANTI JOIN paid USING (nis, mes)),
found AS (SELECT g.nis, g.mes, arg_max(situacao, (ocorrido_em, recebido_em, evento_id)) AS situacao
  FROM gaps g LEFT JOIN e ON e.nis = g.nis AND e.ocorrido_em <= g.mes GROUP BY g.nis, g.mes)
SELECT nis, strftime(mes, '%Y%m') AS mes, situacao FROM found
WHERE situacao IS NULL OR situacao NOT IN ('BLOQUEADO', 'SUSPENSO', 'CANCELADO')"""
