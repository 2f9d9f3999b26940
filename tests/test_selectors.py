"""CSS selectors, paths of first matches and selector-driven extraction."""

import pytest

from vitrina.functions.html import parse_html
from vitrina.operators import pages as ops
from vitrina.plans import page_jobs as pj
from vitrina.sources.tables import read_table

from .conftest import data_dir

DOC = parse_html(
    '<div id="main"><ul class="pager x"><li class="next"><a href="n.html" rel="next">n</a></li></ul>'
    '<article class="product_pod"><h3>plain</h3><h3><a title="T">t</a></h3><p class="price_color">£1</p></article>'
    '<article class="product_pod_x"><p class="price_color">£2</p></article></div>')


def tags(nodes):
    return [(n.tag, n.attrs.get("class")) for n in nodes]


def test_selectors_to_csv_equals_digest_names_and_values(spark):
    d = data_dir("odd")
    got = pj.selectors_to_csv(spark, d)
    want = ops.named_values(ops.current_digests(read_table(spark, d, "catalog_pages")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
