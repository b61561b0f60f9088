import numpy as np

from adreach.llm.toxicity import INPUTS, WINDOW, Network, fit_toxicity, windows, with_toxicity
from tests.llm.helpers import ODD_TEXTS, documents


def test_gradients_equal_differences():
    draw, network = np.random.default_rng(1), Network()
    length = np.array([WINDOW, 3, 20])
    x = draw.standard_normal((WINDOW, 3, INPUTS)).astype(np.float32) * (np.arange(WINDOW)[:, None] < length)[:, :, None]
    error = np.array([1.0, -2.0, 0.5], np.float32)
    gradients = network.gradients(error, network.forward(x, length, keep=True)[1])
    for name, weight in network.weights.items():
        at = (0,) * weight.ndim
        value, found = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = value + step
            found.append(float((network.forward(x, length)[0] * error).sum()))
        weight[at] = value
        assert abs((found[0] - found[1]) / 0.02 - gradients[name][at]) < 1e-2


def test_windows_cover_every_word():
    starts = np.array([0, 0, 1, 200, 248])
    first, length, text = windows(starts)
    covered = {(t, p) for f, n, t in zip(first, length, text) for p in range(f, f + n)}
    assert covered == {(t, p) for t in range(4) for p in range(starts[t], starts[t + 1])}


def test_learns_made_up_rude_words_and_scores_odd_rows(spark):
    # "grumbo" stands for a rude word; its endings vary, and some occur only in the scored texts.
    draw = np.random.default_rng(2)
    plain = lambda n: [f"w{i}" for i in draw.integers(0, 300, n)]
    texts = [plain(60) for _ in range(400)]
    for i in range(0, 400, 4):
        texts[i][draw.integers(0, 60)] = f"grumbo{'abcdef'[draw.integers(0, 6)]}"
    rows = spark.createDataFrame([(i, " ".join(t), int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(rows)
    seen = [" ".join(plain(500) + ["grumboz"] + plain(500)), " ".join(plain(1000)), *ODD_TEXTS]
    seen += [seen[0].replace(" ", "\n"), seen[0].replace(" ", "\t")]
    scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(documents(spark, seen, "toxicity"), model).collect()}
    assert scores[0] > 0.5 > scores[1] and len(scores) == len(seen)
    assert abs(scores[len(seen) - 1] - scores[0]) < 1e-6 and abs(scores[len(seen) - 2] - scores[0]) < 1e-6
    assert scores[3] == scores[4] == scores[5] == 0.0


def test_no_labels_and_no_texts(spark):
    model = fit_toxicity(documents(spark, []).selectExpr("*", "1 as toxic"))
    assert all(0 <= r["toxicity"] <= 1 for r in with_toxicity(documents(spark), model).collect())
    assert with_toxicity(documents(spark, []), model).count() == 0
