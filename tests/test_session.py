import threading
import time

from emporium.session import side_by_side


def test_only_a_few_jobs_run_at_once():
    lock, running, seen = threading.Lock(), [], []

    def job(number):
        with lock:
            running.append(number)
            seen.append(len(running))
        time.sleep(0.02)
        with lock:
            running.remove(number)
        return number

    assert side_by_side([lambda n=n: job(n) for n in range(12)]) == list(range(12))
    assert 1 < max(seen) <= 3
