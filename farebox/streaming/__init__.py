"""Structured Streaming versions of the jobs.

Monthly files arrive in a folder. A file-arrival stream (paths only) feeds
``foreachBatch`` handlers that reconcile each batch of drifting files with
the batch job's own code; stateful work runs as a second stream over the
reconciled rows, with its state in a checkpoint. Restarting any query with
the same checkpoint resumes where it stopped, without losing or repeating a
file.
"""
