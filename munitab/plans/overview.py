"""Crime, waste and green areas side by side, per commune and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.functions.columns import classify_treatment, whole_number_key
from munitab.plans.crime_reports import crime_twelve_month_trend
from munitab.plans.waste import known_communes, typed_records, waste_csv_rows
from munitab.sources.landed import read_comunas, read_table

AREAS = {4037: "plazas", 4039: "parques", 512: "mantenida"}
MEASURES = ("delitos", "toneladas", "valorizadas", *AREAS.values())


def commune_years(crime: DataFrame, waste: DataFrame, indicators: DataFrame, comunas: DataFrame) -> DataFrame:
    """One row per commune code and year with any measure; see ``commune_year_panel``.

    Each subject is summed on its own first, so the subjects meet in one row each
    per commune and year, however many records there are.
    """
    unit = ["cut_comuna", "anio"]
    offences = crime.groupBy("cut_comuna", F.year("fecha").alias("anio")).agg(F.sum("delito_n").alias("delitos"))
    recovered = F.when(classify_treatment("tratamiento") == "Valorización", F.col("toneladas"))
    tonnes = (typed_records(waste).join(known_communes(comunas).select("cut_comuna").distinct(), "cut_comuna", "left_semi")
              .groupBy("cut_comuna", F.col("año").alias("anio"))
              .agg(F.sum("toneladas").alias("toneladas"), F.sum(recovered).alias("valorizadas"))
              .withColumn("valorizadas", F.when(F.col("toneladas").isNotNull(), F.coalesce("valorizadas", F.lit(0.0)))))
    cells = indicators.where(F.col("variable_id").isin(list(AREAS))).groupBy(
        whole_number_key("code").alias("cut_comuna"), F.col("year").alias("anio"))
    areas = cells.agg(*(F.max(F.when(F.col("variable_id") == i, F.struct("retrieved_at", "value")))["value"].alias(name)
                        for i, name in AREAS.items()))
    together = (offences.unionByName(tonnes, allowMissingColumns=True).unionByName(areas, allowMissingColumns=True)
                .where("cut_comuna is not null and anio is not null")
                .groupBy(*unit).agg(*(F.max(m).alias(m) for m in MEASURES))
                .where(F.coalesce(*MEASURES).isNotNull()))
    names = comunas.groupBy("cut_comuna").agg(F.max(F.struct("comuna", "cut_region")).alias("of"))
    return together.join(names, "cut_comuna", "left").select(*unit, "of.comuna", "of.cut_region", *MEASURES)


def commune_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities compared across subjects.

    delitos: offences counted in the year; toneladas and valorizadas: waste, and the
    recovered part of it; plazas, parques and mantenida: square metres of public
    squares, urban parks and maintained green areas at their latest retrieval.
    """
    return commune_years(crime_twelve_month_trend(spark, tables_dir), waste_csv_rows(spark, tables_dir),
                         read_table(spark, tables_dir, "indicator_values"), read_comunas(spark, tables_dir))
