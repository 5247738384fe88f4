"""DataFrame operators that Spark lacks, designed so that no key's rows must fit in one task."""
