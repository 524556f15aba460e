"""DataFrame -> DataFrame building blocks of the repeat-activation funnel.

Every operator takes ``keys``, the grouping columns that identify one funnel
evaluation: ``("user_id",)`` for a single run day, or ``("run_day",
"user_id")`` when many run days are evaluated in one job.
"""
