"""Log of all request attempts made by live models, in the same format as a model service's call log."""

from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsmith.schemas import TABLE_SCHEMAS
from pairsmith.sources.filesystem import Location, literal_path
from pairsmith.tasks import Task

_CALL_LOG_DDL = f"{TABLE_SCHEMAS['model_calls']}, error string"


class AttemptLog:
    """An append-only Parquet directory with the `model_calls` schema plus an `error` message column.

    Call-log reports, streaming queries and `ReplayModel` read it directly. Only one process may write at a time.
    Attempts are logged when their responses are stored, so if a task is lost before then, only the service has
    a record of its attempts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self.location = spark, str(location)
        self._lock = Lock()
        self._first_id = self._next_id = (
            self.calls().agg(F.zeroifnull(F.max("call_id")) + 1).first()[0]
        )

    def calls(self) -> DataFrame:
        """Return all calls in the log."""
        if not Location(self._spark, self.location).exists():
            return self._spark.createDataFrame([], _CALL_LOG_DDL).limit(0)
        return self._spark.read.schema(_CALL_LOG_DDL).parquet(
            literal_path(self.location)
        )

    def added_calls(self) -> DataFrame:
        """Return the calls appended since this instance was created."""
        return self.calls().filter(F.col("call_id") >= self._first_id)

    def add(self, requests: DataFrame, task: Task) -> None:
        """Append each request's `calls`. Also expects `row_id`, `file_id`, `n_rows`, `request_key` and `response`.

        A later run reuses the idempotency key when it resends a request. To distinguish attempts across runs,
        the logged key is suffixed with a slash and the first `call_id` of the appended batch.
        """
        response = F.when(F.col("outcome") == "ok", F.col("response"))
        now = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
        calls = (
            requests.drop("error")
            .select("*", F.posexplode("calls").alias("earlier", "call"))
            .select("*", "call.*")
        )
        usage = {
            name: F.get_json_object(response, f"$.usage.{name}")
            for name in ("input_tokens", "output_tokens")
        }
        with self._lock:
            log_cols = {
                "call_id": self._next_id + F.monotonically_increasing_id(),
                "request_key": F.concat("request_key", F.lit(f"/{self._next_id}")),
                "task": F.lit(task.name),
                "pass_no": F.lit(task.pass_no or 1),
                "attempt": F.col("earlier") + 1,
                "logged_at": F.greatest(now, "started_at"),
                "response": response,
                **{name: count.try_cast("int") for name, count in usage.items()},
            }
            typed_cols = (
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(_CALL_LOG_DDL)
            )
            metrics = Observation()
            log_df = (
                calls.withColumns(log_cols)
                .select(*typed_cols)
                .observe(metrics, F.max("call_id").alias("last_id"))
            )
            log_df.write.parquet(self.location, mode="append")
            self._next_id = (metrics.get.get("last_id") or self._next_id) + 1
