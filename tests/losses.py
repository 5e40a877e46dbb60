"""Fault injection that simulates worker loss in a local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_machines(spark, every=3):
    """Kill the running tasks and invalidate all shuffle output once per ``every`` jobs.

    This forces Spark to retry those tasks and recompute their upstream stages.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def kill_running_tasks():
        next_task_id = jvm_sc.taskScheduler().nextTaskId()
        recent_task_ids = range(
            next_task_id - jvm_sc.defaultParallelism(), next_task_id
        )
        return sum(
            jvm_sc.killTaskAttempt(task_id, False, "its machine was lost")
            for task_id in recent_task_ids
        )

    def inject_faults():
        while not stop_event.wait(0.03):
            job_id = max(tracker.getActiveJobsIds(), default=None)
            is_due = job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every
            )
            if is_due and kill_running_tasks():
                affected_job_ids.append(job_id)
                jvm_sc.dagScheduler().workerRemoved(
                    "local", host, "the machine was lost"
                )

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield
        assert affected_job_ids and injector_thread.is_alive()
    finally:
        stop_event.set()
        injector_thread.join()
