"""Warehouse storage layout: one directory per namespace, resolved from the run's target."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from ledgermill.sources.filesystem import FileSystem

# Production namespaces, plus the isolated namespace for validation runs.
FINANCE_NAMESPACE = "finances_objective_r"
GOLD_NAMESPACE = "mart_gold"
VALIDATION_NAMESPACE = "ci_validation"


@dataclass(frozen=True)
class Target:
    """A build environment. An isolated target builds every model in its default namespace."""

    default_namespace: str
    isolated: bool = False

    def namespace_for(self, custom_namespace: str | None) -> str:
        """Return ``custom_namespace``, or the default namespace if it is None or the target is isolated."""
        if self.isolated or custom_namespace is None:
            return self.default_namespace
        return custom_namespace.strip()


PRODUCTION = Target(FINANCE_NAMESPACE)
VALIDATION = Target(VALIDATION_NAMESPACE, isolated=True)
TARGETS = {"prod": PRODUCTION, "ci": VALIDATION}


class Warehouse:
    """Tables stored at ``<root>/<namespace>/<name>``, and temporary views named from the same three parts.

    Jobs register the models they write as ``<namespace>.<name>`` in the Spark catalog. Use
    ``in_catalog=False`` for a scratch warehouse so it does not overwrite the main warehouse's catalog entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: Target = PRODUCTION,
        *,
        in_catalog: bool = True,
    ) -> None:
        self.spark = spark
        self.target = target
        self.in_catalog = in_catalog
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._view_prefix = f"warehouse_{sha256(self.root.encode()).hexdigest()[:16]}__"

    def table_path(self, name: str, custom_namespace: str | None = None) -> str:
        return f"{self.root}/{self.target.namespace_for(custom_namespace)}/{name}"

    def catalog_name(
        self, name: str, custom_namespace: str | None = None
    ) -> str | None:
        return (
            f"{self.target.namespace_for(custom_namespace)}.{name}"
            if self.in_catalog
            else None
        )

    def view_name(self, name: str, custom_namespace: str | None = None) -> str:
        return (
            f"{self._view_prefix}{self.target.namespace_for(custom_namespace)}__{name}"
        )

    def tables(self) -> dict[tuple[str, str], str]:
        """Return the stored table paths across all targets, keyed by ``(namespace, name)``."""
        return {
            (namespace, name): f"{self.root}/{namespace}/{name}"
            for namespace in self._files.subfolders(self.root)
            for name in self._files.subfolders(f"{self.root}/{namespace}")
            if not (namespace.startswith("_") or name.startswith("_"))
        }

    def views(self) -> dict[tuple[str, str], str]:
        """Return the temporary view names across all targets, keyed by ``(namespace, name)``."""
        view_rows = (
            self.spark.sql(f"SHOW VIEWS LIKE '{self._view_prefix}*'")
            .select("viewName")
            .collect()
        )
        return {
            tuple(view.removeprefix(self._view_prefix).split("__", 1)): view
            for (view,) in view_rows
        }
