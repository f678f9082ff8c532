"""Multi-stage plans: resumable crawls, job registry upkeep and log reports."""
