"""Steps that go over few rows many times take few tasks, however wide the shuffles are."""

import pytest

from munitab.llm.components import connected_components
from munitab.llm.languages import learn_languages

WIDTH = 40


@pytest.fixture
def count_tasks(spark):
    """Runs a step with ``WIDTH`` shuffle partitions that Spark does not merge; gives its result and the tasks of each stage."""
    wide = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(WIDTH)}
    before = {k: spark.conf.get(k) for k in wide}
    context = spark.sparkContext

    def run(step):
        context.setJobGroup(step.__name__, "counted")
        result, tracker = step(), context.statusTracker()
        stages = {s for j in tracker.getJobIdsForGroup(step.__name__) for s in tracker.getJobInfo(j).stageIds}
        infos = [tracker.getStageInfo(s) for s in stages]
        return result, [i.numCompletedTasks for i in infos if i and i.numCompletedTasks]

    for k, v in wide.items():
        spark.conf.set(k, v)
    yield run
    context.setLocalProperty("spark.jobGroup.id", None)
    for k, v in before.items():
        spark.conf.set(k, v)


def test_few_links_take_few_tasks(spark, count_tasks):
    links = spark.createDataFrame([(i, i + 1) for i in range(30) if i != 14], "a long, b long")

    def group():
        return sorted(map(tuple, connected_components(links).collect()))

    found, tasks = count_tasks(group)
    assert found == [(i, 0 if i < 15 else 15) for i in range(31)]
    assert sum(tasks) < 10 * WIDTH


def test_models_pass_over_training_texts_in_few_tasks(spark, count_tasks):
    # Made-up texts.
    texts = [(lang, f"{word} {i}") for lang, word in (("en", "the house"), ("de", "das Haus"), ("fr", "la maison"))
             for i in range(20)]
    labelled = spark.createDataFrame(texts, "lang string, text string")

    def learn():
        return learn_languages(labelled)

    model, tasks = count_tasks(learn)
    assert model.predict(["das Haus 99", "la maison 99"])[0] == ["de", "fr"]
    assert sum(tasks) < len(tasks) * WIDTH / 2
