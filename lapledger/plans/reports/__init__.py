"""The six standard reports, their corrected counterparts and the job that exports them."""
