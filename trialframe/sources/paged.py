"""A parallel reader for the paged service, as a Python data source.

The caller supplies ``fetch(study_key, page, filters) -> envelope dict``. Planning fetches page 0
of every study to learn ``totalPages`` (one page when absent) and splits the remaining pages into
ranges, one input partition per range, so pages are fetched in parallel by the executors instead
of one by one. The filter specification is sent with every request; since the service decides
what it does with it, the rows should be checked again in Spark after parsing.

With ``push_filters`` a plain ``where`` reaches the service too. Conditions on ``study_key`` choose the studies
to fetch. To filter on members of the items, add them to the schema as columns, under their own names: they hold
the member where it has the column's type, else null. Their conditions are added to the filter specification, and
Spark checks them again on what comes back. This needs ``spark.sql.python.filterPushdown.enabled``.

The reader classes are built inside :func:`paged_source`, so executors receive them with the
fetch function and need nothing but PySpark installed.
"""

from __future__ import annotations

from collections.abc import Callable

PAGE_SCHEMA = "study_key string, page bigint, position bigint, item string"


def paged_source(fetch: Callable[[str, int, dict], dict], name: str = "trialframe_paged", push_filters: bool = False):
    """A data source class named ``name`` that reads pages through ``fetch``.

    Register it with ``spark.dataSource.register(cls)`` and read with
    ``spark.read.format(name).option("studies", "A,B").option("filter", json_spec).load()``.
    Option ``pagesPerPartition`` (default 4) sets how many pages one task fetches.
    """
    import json

    from pyspark.sql.datasource import (
        DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual, Not)

    operators = {EqualTo: "==", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
    python_types = {"string": str, "boolean": bool, "bigint": int, "double": float}

    class PageRange(InputPartition):
        def __init__(self, study_key: str, start: int, stop: int, first: dict | None = None):
            super().__init__((study_key, start, stop))
            self.study_key = study_key
            self.start = start
            self.stop = stop
            self.first = first

    class PagedReader(DataSourceReader):
        def __init__(self, options: dict, schema):
            fields = {f.name: f.dataType.simpleString() for f in schema.fields[4:]}
            if unknown := {t for t in fields.values() if t not in python_types}:
                raise ValueError(f"members can be read as {', '.join(python_types)}, not as {', '.join(sorted(unknown))}")
            self.members = {member: python_types[t] for member, t in fields.items()}
            self.studies = [s for s in options.get("studies", "").split(",") if s]
            self.filters = json.loads(options.get("filter", "{}"))
            self.pages_per_partition = int(options.get("pagesPerPartition", "4"))

        def partitions(self):
            parts = []
            for study in self.studies:
                first = fetch(study, 0, self.filters)
                total = (first.get("pagination") or {}).get("totalPages") or 1
                parts.append(PageRange(study, 0, 1, first))
                for start in range(1, total, self.pages_per_partition):
                    parts.append(PageRange(study, start, min(total, start + self.pages_per_partition)))
            return parts

        def read(self, partition):
            for page in range(partition.start, partition.stop):
                if page == 0 and partition.first is not None:
                    envelope = partition.first
                else:
                    envelope = fetch(partition.study_key, page, self.filters)
                for position, item in enumerate(envelope.get("data") or []):
                    text = json.dumps(item, ensure_ascii=False, separators=(",", ":"))
                    own = item if isinstance(item, dict) else {}
                    found = [own.get(m) if type(own.get(m)) is t else None for m, t in self.members.items()]
                    yield (partition.study_key, page, position, text, *found)

    class FilteringReader(PagedReader):
        def pushFilters(self, filters):
            for condition in filters:
                yield condition
                if isinstance(condition, Not):  # how Spark writes that a boolean is false
                    inner = condition.child
                    if not (isinstance(inner, EqualTo) and inner.value is True):
                        continue
                    condition = EqualTo(inner.attribute, False)
                column, value = condition.attribute[0], getattr(condition, "value", None)
                if column == "study_key" and isinstance(condition, EqualTo | In):
                    wanted = value if isinstance(condition, In) else [value]
                    self.studies = [s for s in self.studies if s in wanted]
                elif column in self.members and type(condition) in operators and type(value) is self.members[column]:
                    # A second condition on a member is left to Spark.
                    self.filters.setdefault(column, value if isinstance(condition, EqualTo) else [operators[type(condition)], value])

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return (FilteringReader if push_filters else PagedReader)(self.options, schema)

    return PagedSource
