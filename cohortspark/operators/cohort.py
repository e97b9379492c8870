"""Cohort operators: index cohorts, demographics, exposures, death resolution and outcomes.

Each operator takes and returns DataFrames keyed by the subject id. Per-subject summaries are
computed with hash aggregates (partial aggregation before the shuffle) and then joined to the
cohort, so the join partners are already hash-partitioned on the subject key and the planner
adds no extra exchange for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.codes import ALS, CodeSet, RILUZOLE_CODES, clean_code
from cohortspark.functions.dates import fractional_years, years_crossed


def index_cohort(events: DataFrame, date_col: str, min_dates: int = 2, key: str = "patid",
                 cnt_name: str = "dx_cnt", index_name: str = "dx_date1") -> DataFrame:
    """Subjects whose qualifying events span at least ``min_dates`` distinct non-null dates;
    the index date is the earliest."""
    ev = events.filter(F.col(date_col).isNotNull()).select(key, F.col(date_col).alias("_d"))
    agg = ev.groupBy(key).agg(F.count_distinct("_d").alias(cnt_name), F.min("_d").alias(index_name))
    return agg.filter(F.col(cnt_name) >= min_dates)


def match_codes(events: DataFrame, codes: CodeSet, code_col: str = "dx", text_col: str | None = None) -> DataFrame:
    return events.filter(codes.matches(code_col, text_col))


def als_cohort(diagnosis: DataFrame, codes: CodeSet = ALS, min_dates: int = 2) -> DataFrame:
    """ALS cohort: diagnosed on at least two distinct dates; index is the first (patid, dx_cnt, dx_date1)."""
    return index_cohort(match_codes(diagnosis.select("patid", "dx", "dx_date"), codes), "dx_date", min_dates)


def attach_demographics(cohort: DataFrame, demographic: DataFrame, index_col: str = "dx_date1",
                        how: str = "inner") -> DataFrame:
    """Sex, race, ethnicity, boundary-crossing age and fractional age at the index date."""
    demo = demographic.select("patid", "birth_date", "sex", "race", "hispanic")
    j = cohort.join(demo, "patid", how)
    return (j.withColumn("ethnicity", F.col("hispanic"))
             .withColumn("age_at_dx", years_crossed("birth_date", index_col).cast("int"))
             .withColumn("age_frac", fractional_years("birth_date", index_col)))


def resolve_death_dates(death: DataFrame) -> DataFrame:
    """One row per patient with a dated death report: distinct-date count, conflict flag, the date
    when unambiguous (``death_date_drop``) and the earliest date."""
    d = death.filter(F.col("death_date").isNotNull()).select("patid", F.to_date("death_date").alias("d"))
    agg = d.groupBy("patid").agg(F.count_distinct("d").alias("n_dates"), F.min("d").alias("death_date_earliest"))
    return agg.select(
        "patid", "n_dates",
        F.when(F.col("n_dates") > 1, 1).otherwise(0).alias("conflict"),
        F.when(F.col("n_dates") == 1, F.col("death_date_earliest")).alias("death_date_drop"),
        "death_date_earliest")


def last_visit_on_or_before(encounter: DataFrame, study_end: str) -> DataFrame:
    return (encounter.filter(F.col("admit_date") <= F.lit(study_end).cast("date"))
            .groupBy("patid").agg(F.max("admit_date").alias("censor_date")))


def time_to_event(cohort: DataFrame, death: DataFrame, encounter: DataFrame, study_end: str = "2024-12-31",
                  index_col: str = "dx_date1", on_conflict: str = "drop") -> DataFrame:
    """Death status, outcome date and days from index; censored at the last visit on or before study end.
    ``on_conflict='drop'`` treats conflicting death dates as no death; ``'earliest'`` takes the first."""
    dd = resolve_death_dates(death)
    death_col = "death_date_drop" if on_conflict == "drop" else "death_date_earliest"
    dd = dd.select("patid", F.col(death_col).alias("death_date"))
    lv = last_visit_on_or_before(encounter.select("patid", "admit_date"), study_end)
    j = cohort.join(dd, "patid", "left").join(lv, "patid", "left")
    status = F.when(F.col("death_date").isNotNull(), 1).otherwise(0)
    outcome_date = F.when(F.col("death_date").isNotNull(), F.col("death_date")).otherwise(F.col("censor_date"))
    return (j.withColumn("outcome_status", status)
             .withColumn("outcome_date", outcome_date)
             .withColumn("days", F.datediff("outcome_date", index_col)))


def drug_rows(prescribing: DataFrame, codes: Sequence[str], name_term: str | None) -> DataFrame:
    """Prescriptions matching a code list, or whose free-text name contains a term (any case)."""
    cond = F.col("rxnorm_cui").isin(list(codes))
    if name_term:
        cond = cond | F.lower(F.col("raw_rx_med_name")).contains(name_term.lower())
    return prescribing.filter(F.coalesce(cond, F.lit(False)))


def drug_exposure(cohort: DataFrame, prescribing: DataFrame, codes: Sequence[str] = RILUZOLE_CODES,
                  name_term: str | None = "riluzole", prefix: str = "riluzole") -> DataFrame:
    """Ever-use flag and days from first to last start date; zero without use."""
    rx = drug_rows(prescribing.select("patid", "rxnorm_cui", "raw_rx_med_name", "rx_start_date"), codes, name_term)
    rx = rx.join(cohort.select("patid"), "patid", "left_semi")
    agg = rx.groupBy("patid").agg(F.min("rx_start_date").alias("_first"), F.max("rx_start_date").alias("_last"),
                                  F.lit(1).alias(f"{prefix}_ind"))
    j = cohort.select("patid").join(agg, "patid", "left")
    return j.select("patid",
                    F.coalesce(F.col(f"{prefix}_ind"), F.lit(0)).cast("int").alias(f"{prefix}_ind"),
                    F.coalesce(F.datediff("_last", "_first"), F.lit(0)).cast("int").alias(f"{prefix}_dur"))


def horizon_outcome(df: DataFrame, limits: dict[str, int], status_col: str = "outcome_status",
                    days_col: str = "days") -> DataFrame:
    """Event within N days (subjects censored earlier, or with unknown days, count as 0)."""
    out = df
    for name, lim in limits.items():
        flag = (F.col(status_col) == 1) & (F.col(days_col) <= lim)
        out = out.withColumn(name, F.when(F.coalesce(flag, F.lit(False)), 1).otherwise(0))
    return out


def flags_from_codes(cohort: DataFrame, sources: Sequence[tuple[DataFrame, str, str, dict[str, Sequence[str]]]],
                     index_col: str, hi_days: int | None, lo_days: int | None = None) -> DataFrame:
    """0/1 flag per endpoint from several coded sources.

    ``sources`` items are (events, code column, date expression column, {flag: codes}). A code counts
    when its date is within [index + lo, index + hi] (either bound optional)."""
    flag_names = []
    tagged = []
    for events, code_col, date_col, mapping in sources:
        code = clean_code(code_col)
        tag = F.lit(None).cast("string")
        for flag, codes in mapping.items():
            tag = F.when(code.isin(list(codes)), F.lit(flag)).otherwise(tag)
            if flag not in flag_names:
                flag_names.append(flag)
        ev = events.select("patid", F.col(date_col).alias("_d"), tag.alias("_flag")).filter(F.col("_flag").isNotNull())
        tagged.append(ev)
    ev = tagged[0]
    for t in tagged[1:]:
        ev = ev.unionByName(t)
    j = ev.join(cohort.select("patid", index_col), "patid")
    cond = F.lit(True)
    if hi_days is not None:
        cond = cond & (F.col("_d") <= F.date_add(F.col(index_col), hi_days))
    if lo_days is not None:
        cond = cond & (F.col("_d") >= F.date_add(F.col(index_col), lo_days))
    hits = j.filter(cond).groupBy("patid").agg(*[F.max(F.when(F.col("_flag") == f, 1).otherwise(0)).alias(f)
                                                 for f in flag_names])
    out = cohort.select("patid").join(hits, "patid", "left")
    return out.select("patid", *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in flag_names])


def restrict_to(events: DataFrame, cohort: DataFrame, key: str | Sequence[str] = "patid") -> DataFrame:
    """Keep events of cohort members (a semi-join; the planner broadcasts a small cohort at runtime)."""
    keys = [key] if isinstance(key, str) else list(key)
    return events.join(cohort.select(*keys).distinct() if len(keys) > 1 else cohort.select(*keys), keys, "left_semi")


def coalesce_date(*cols: str) -> Column:
    return F.coalesce(*[F.col(c) for c in cols])
