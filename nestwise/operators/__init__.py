"""DataFrame -> DataFrame operators of the relocation workload."""
