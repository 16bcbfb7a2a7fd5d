"""Jobs on some elections clean the rows of those alone, with the results that the whole vote fact gives."""

from pathlib import Path

import pytest
from urna.plans.results import PLACE_KEY, Results
from urna.sources.sinks import path_exists

from table_folder import data_dir


@pytest.fixture
def root(tmp_path):
    """The tables under a path of their own, for which nothing is stored yet."""
    for table in Path(data_dir("sf0.001")).iterdir():
        (tmp_path / table.name).symlink_to(table)
    return str(tmp_path)


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def _same_without_the_whole_fact(spark, root, job):
    res = Results(spark, root)
    alone = _rows(job(spark, root))
    assert not path_exists(spark, f"{res.store}/fact")
    assert res.fact.count() > 0
    assert alone == _rows(job(spark, root))
    return alone


def test_votes_of_one_election(spark, root):
    election = (2015, "GENERAL", "PROVISORIO", "NORMAL")
    votes = _same_without_the_whole_fact(spark, root, lambda spark, root: Results(spark, root).votes_of(election))
    res = Results(spark, root)
    assert votes and votes == _rows(res.fact.where(res.fact["eleccion_id"] == res.election_id(*election)))


def test_circuits_are_those_of_the_fact(spark, root):
    circuits = _same_without_the_whole_fact(spark, root, lambda spark, root: Results(spark, root).circuits)
    assert circuits == _rows(Results(spark, root).fact.select("eleccion_id", *PLACE_KEY).distinct())
