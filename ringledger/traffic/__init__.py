"""Call traffic analytics: caller behaviour, service levels, agent workload and demand patterns."""
