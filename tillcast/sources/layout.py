"""Storage paths for each data layer under a base folder."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Layout:
    """Folder layout of a deployment. `base` may be any path that Spark can write to."""

    base: str

    @property
    def bronze(self) -> str:
        return f"{self.base}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.base}/silver"

    @property
    def features(self) -> str:
        return f"{self.base}/features/daily"

    @property
    def predictions(self) -> str:
        return f"{self.base}/predictions"

    @property
    def product_predictions(self) -> str:
        return f"{self.base}/product_predictions"

    @property
    def test_predictions(self) -> str:
        return self.gold("test_predictions")

    @property
    def monitoring(self) -> str:
        return f"{self.base}/monitoring"

    @property
    def actuals(self) -> str:
        return f"{self.monitoring}/actuals"

    @property
    def prediction_log(self) -> str:
        return f"{self.monitoring}/prediction_log"

    @property
    def rejected_requests(self) -> str:
        return f"{self.monitoring}/rejected_requests"

    @property
    def runs(self) -> str:
        return f"{self.base}/tracking/runs"

    @property
    def registry(self) -> str:
        return f"{self.base}/tracking/registry"

    @property
    def production_model(self) -> str:
        return self.model("production")

    def model(self, name: str) -> str:
        return f"{self.base}/models/{name}"

    def gold(self, name: str) -> str:
        return f"{self.base}/gold/{name}"

    def report(self, name: str) -> str:
        return f"{self.base}/reports/{name}"

    def stage_marker(self, stage: str) -> str:
        return f"{self.base}/_finished/{stage}"


def get_run_date_path(table_path: str, run_date: date) -> str:
    """Return the path of a prediction table's partition for the given run date."""
    return f"{table_path}/run_date={run_date.isoformat()}"
