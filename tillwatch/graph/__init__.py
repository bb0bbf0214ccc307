"""Customer-merchant graph analytics: fraud rings, k-cores, communities and risk propagation."""
