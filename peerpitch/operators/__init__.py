"""DataFrame-to-DataFrame transformations. They are independent of storage paths and write only to shared scratch space."""
