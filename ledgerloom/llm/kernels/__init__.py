"""NumPy kernels that run inside Spark tasks on partitioned, bounded-size batches."""
