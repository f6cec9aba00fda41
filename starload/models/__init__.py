"""Models that infer missing job posting attributes (pay, remote work, skills, roles) and forecast posting volume."""
