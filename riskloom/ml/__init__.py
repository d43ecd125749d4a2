"""Default-risk models: feature preprocessing, distributed training, scoring and evaluation."""
