"""MLlib models for startup success classification, funding amount regression and investor segmentation."""
