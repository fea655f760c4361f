"""Registry of the jobs and dataset queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.plans.exercises.clinic import CLINIC_QUESTIONS
from tallyhouse.plans.exercises.shop import SHOP_QUESTIONS
from tallyhouse.plans.exercises.video import VIDEO_QUESTIONS
from tallyhouse.plans.questions import Question
from tallyhouse.plans.reports.relational import MARKETPLACE_REPORTS, RETAIL_REPORTS
from tallyhouse.sources.schemas import clinic, marketplace, retail, shop, video
from tallyhouse.sources.table import Table


class RelationalDataset(NamedTuple):
    tables: Sequence[Table]
    questions: Mapping[str, Question]


DATASETS = {
    "marketplace": RelationalDataset(marketplace.TABLES, MARKETPLACE_REPORTS),
    "retail": RelationalDataset(retail.TABLES, RETAIL_REPORTS),
    "shop": RelationalDataset(shop.TABLES, SHOP_QUESTIONS),
    "video": RelationalDataset(video.TABLES, VIDEO_QUESTIONS),
    "clinic": RelationalDataset(clinic.TABLES, CLINIC_QUESTIONS),
}


def discover_feed_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find every public ``(spark, source) -> DataFrame`` function in this package, in module order."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member)
    }


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required_params = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
