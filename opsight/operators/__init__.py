"""DataFrame -> DataFrame building blocks for the jobs in ``opsight.plans``."""
