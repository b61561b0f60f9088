from pathlib import Path

from adreach.llm.texts import release_memory


def _held_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_memory_of_finished_work_is_given_back():
    blocks = [bytes(2000) for _ in range(100_000)]
    last = bytes(2000)  # lies above the others, so that the heap cannot simply shrink
    del blocks
    before = _held_mb()
    release_memory()
    assert _held_mb() < before - 100
    assert last
