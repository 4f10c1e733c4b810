"""Ready-made reports. Each is a function of a session and the input folder, and returns a DataFrame.

They only wire tables to operators and jobs. Where a job writes, it gets an empty warehouse on the cluster's shared
scratch storage, so every call describes a first run. Call the job itself to keep its outputs.
"""
