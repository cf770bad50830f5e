"""Proposing record selectors for sites whose pages have changed.

Records are what a page repeats: elements of one class, each of which holds a set
of different parts.  Wrappers around several records hold the same parts many
times over, and a record's fields hold none.  Each class of a site is scored by
this over all pages, and the best one becomes the selector.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.html import Element, Selector, parse_html
from harvestlens.functions.text import url_host
from harvestlens.operators.extraction import on_all_cores, page_by_page
from harvestlens.operators.monitoring import successful_pages

CLASS_NAME = re.compile(r"[A-Za-z0-9_-]+")
FOUND = "site_name string, name string, parts long, elements long, depth double, pages long, matched long"


def _parts(element: Element) -> int:
    """How many different parts an element holds, less those that it holds repeatedly."""
    inner = Counter((" ".join(sorted(e.classes)), e.tag) for e in element.iter() if e is not element)
    return sum(1 if times == 1 or not classes else -1 for (classes, _), times in inner.items())


def page_classes(doc: Element) -> dict[str, tuple[int, int, float]]:
    """By class name: the parts in its elements where the page repeats them, their number, and their depths in all.

    Of several classes of one element, the first counts as the outermost.
    """
    found = defaultdict(list)
    waiting = [(doc, 0)]
    while waiting:
        element, depth = waiting.pop()
        names = list(dict.fromkeys(name for name in element.attrs.get("class", "").split() if CLASS_NAME.fullmatch(name)))
        for place, name in enumerate(names):
            found[name].append((element, depth + place / 1000))
        waiting += [(child, depth + 1) for child in element.children if isinstance(child, Element)]
    return {
        name: (sum(max(_parts(e), 0) for e, _ in own) if len(own) > 1 else 0, len(own), sum(depth for _, depth in own))
        for name, own in found.items()
    }


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in FOUND.split(", "))])
    for batch in batches:
        totals: dict[tuple[str, str], list[float]] = defaultdict(lambda: [0, 0, 0.0, 0, 0])
        for page in page_by_page(batch):
            doc = parse_html(page["html"])
            site = totals[page["site_name"], ""]
            site[3] += 1
            site[4] += len(Selector.parse(page["record_selector"]).select(doc))
            for name, values in page_classes(doc).items():
                own = totals[page["site_name"], name]
                own[:3] = [a + b for a, b in zip(own, values)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, *values))) for key, values in totals.items()], schema)


def record_selectors(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """The best record selector of each enabled site with usable pages, whatever its configured one.

    Returns ``site_name``, ``pages``, ``matched`` (elements that the configured
    selector finds), ``proposed_selector`` and ``records`` (elements that this
    one finds).  Without repeated elements there is no proposal, and no records.
    """
    # The site table is of fixed size.
    enabled = F.broadcast(sites.where("enabled").select(F.lower("host").alias("host"), "site_name", "record_selector"))
    work = successful_pages(pages).withColumn("host", url_host(F.col("url"))).join(enabled, "host").select("site_name", "record_selector", "html")
    found = on_all_cores(work).mapInArrow(_read_pages, FOUND)
    classes = found.groupBy("site_name", "name").agg(*(F.sum(c).alias(c) for c in ("parts", "elements", "depth", "pages", "matched")))
    best = F.max(F.when(F.col("parts") > 0, F.struct("parts", (-F.col("depth")).alias("height"), "name", "elements")))
    proposed = classes.groupBy("site_name").agg(F.sum("pages").alias("pages"), F.sum("matched").alias("matched"), best.alias("best"))
    return proposed.select(
        "site_name", "pages", "matched", F.concat(F.lit("."), "best.name").alias("proposed_selector"), F.coalesce("best.elements", F.lit(0)).alias("records")
    )


def propose_record_selectors(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """A record selector for each enabled site whose configured one finds nothing on its usable pages."""
    return record_selectors(pages, sites).where("matched = 0").drop("matched")
