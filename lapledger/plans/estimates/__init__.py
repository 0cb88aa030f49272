"""Low-cost estimates with documented error, using sketches, sampling and bootstrapping."""
