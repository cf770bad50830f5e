"""Proposed record selectors find the records of pages with known and with changed layouts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from harvestlens.operators import selectors
from harvestlens.operators.selectors import propose_record_selectors, record_selectors
from harvestlens.sources.tables import read_table


def test_known_selectors_are_found_again(spark, sf0001, odd):
    for folder in (sf0001, odd):
        pages, sites = read_table(spark, folder, "price_pages"), read_table(spark, folder, "source_sites")
        configured = {row.site_name: row.record_selector for row in sites.collect()}
        rows = [row for row in record_selectors(pages, sites).collect() if row.matched]
        assert len(rows) >= 3
        assert all((row.proposed_selector, row.records) == (configured[row.site_name], row.matched) for row in rows)


def test_a_new_class_name_only_renames_the_proposal(spark, sf0001):
    pages, sites = read_table(spark, sf0001, "price_pages"), read_table(spark, sf0001, "source_sites")
    before = {r.site_name: r for r in propose_record_selectors(pages, sites).collect()}
    renamed = pages.selectExpr("page_id", "url", "fetch_time", "http_status", "replace(html, 'price-record', 'zz') AS html")
    after = {r.site_name: r for r in propose_record_selectors(renamed, sites).collect()}
    assert before and all(row.proposed_selector == ".price-record" for row in before.values())
    assert all((after[name].proposed_selector, after[name].records) == (".zz", row.records) for name, row in before.items())
