"""Reading the source tables of both models.

Sources are Parquet tables named after the table, one folder per scale of data:
``<folder>/<name>.parquet``.  Column pruning and filters reach the Parquet scan, so a
job reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The flat visit export: its 24 fields in header order, all read as text.
VISIT_EXPORT_FIELDS = (
    "Restaurant", "ServerEmpID", "ServerName", "ServerBirthDate", "StartDateHired",
    "EndDateHired", "HourlyRate", "ServerTIN", "CustomerName", "CustomerPhone",
    "CustomerEmail", "LoyaltyMember", "VisitDate", "VisitTime", "WaitTime", "PartySize",
    "Genders", "MealType", "orderedAlcohol", "FoodBill", "AlcoholBill", "PaymentMethod",
    "TipAmount", "DiscountApplied",
)

# The newer viewing system's CSV export, all text.
VIEWING_CSV_FIELDS = (
    "transaction_id", "user_id", "asset_id", "streaming_date", "minutes_streamed", "device_type",
)

# Declared schemas of the sources; a table without one is read as it is stored.
SCHEMAS = {
    "visit_extract": "line_no long, " + ", ".join(f"{field} string" for field in VISIT_EXPORT_FIELDS),
    "csv_txns": "line_no long, " + ", ".join(f"{field} string" for field in VIEWING_CSV_FIELDS),
    "restaurant_master": "entry_no int, rname string, city string, state string, hasService string",
    "legacy_txns": (
        "row_id long, transaction_id string, user_id string, asset_id string, "
        "streaming_date date, minutes_streamed int, device_type string"
    ),
    "media_assets": "asset_id string, sport string",
    "subscribers": "user_id string, postal_code string",
    "postal_codes": "postal_code string, city_id int",
    "cities": "city_id int, country_id int",
    "countries": "country_id int, country string",
}

RESTAURANT_TABLES = ("visit_extract", "restaurant_master")
VIEWING_TABLES = (
    "legacy_txns", "csv_txns", "countries", "media_assets", "subscribers", "postal_codes", "cities",
)


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream of its files, be it one file or a folder of part files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if system.getFileStatus(place).isFile():
        # A stream reads folders: take the file's folder and let only this file through.
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


class SourceTables:
    """The source tables found in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def state(self, names: tuple[str, ...]) -> str:
        """Names, sizes and times of the tables' files: it changes when any of them is rewritten."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf, files = self.spark.sparkContext._jsc.hadoopConfiguration(), []
        for name in names:
            path = hadoop.Path(self.path(name))
            system = path.getFileSystem(conf)
            if system.exists(path):
                listed = system.listFiles(path, True)
                while listed.hasNext():
                    file = listed.next()
                    files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        return "\n".join(sorted(files))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
