"""Physical plans: no Python in the row path, no fact-sized single partition, pruning."""

import os

import pytest

from saleswright.operators import cleaning
from saleswright.operators.reports import plan_text
from saleswright.plans.warehouse import build_warehouse

from .feeds import GOLDEN_CSV, feed_from_rows, golden_feed, rows_of


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return build_warehouse(golden_feed(spark), str(tmp_path_factory.mktemp("plans")))


def test_typing_runs_on_the_jvm(spark):
    text = plan_text(cleaning.typed_sales(golden_feed(spark)), "extended")
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_routing_never_uses_a_single_partition(spark):
    text = plan_text(cleaning.route(cleaning.typed_sales(golden_feed(spark))), "formatted")
    assert "SinglePartition" not in text
    assert "Window" not in text


def _shuffled(rows) -> str:
    """The parts of the plan that name the columns of a shuffle."""
    return "\n".join(part for part in plan_text(rows, "formatted").split("\n\n") if ") Exchange" in part and "Input" in part)


def test_first_copies_are_found_without_shuffling_texts(spark):
    typed = cleaning.with_rejection_reason(cleaning.typed_sales(golden_feed(spark)))
    shuffled = _shuffled(cleaning.first_copies(typed))
    assert shuffled and "description" not in shuffled and "country" not in shuffled


def test_copies_are_marked_without_shuffling_lines(spark):
    shuffled = _shuffled(cleaning.route(cleaning.typed_sales(golden_feed(spark))))
    assert shuffled and "description" not in shuffled and "country" not in shuffled


def test_copies_are_marked_where_ordinals_need_more_room(spark, monkeypatch):
    typed = cleaning.typed_sales(feed_from_rows(spark, rows_of(GOLDEN_CSV), 60))
    expected = sorted(cleaning.route(typed).select("source_row_number", "layer").collect())
    monkeypatch.setattr(cleaning, "MOST_SHEETS", 0)
    assert sorted(cleaning.route(typed).select("source_row_number", "layer").collect()) == expected


@pytest.mark.parametrize("first_number", [-70, 0, 52, 2**40 + 60])
def test_copies_are_marked_wherever_the_ordinals_start(spark, first_number):
    routed = cleaning.route(cleaning.typed_sales(feed_from_rows(spark, rows_of(GOLDEN_CSV), first_number)))
    layers = {r["source_row_number"] - first_number + 1: r["layer"] for r in routed.collect()}
    assert len(layers) == 13
    assert [n for n, layer in sorted(layers.items()) if layer == cleaning.LAYER_DUPLICATE] == [2, 5]
