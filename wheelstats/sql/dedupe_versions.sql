-- dedupe_versions
WITH
staged AS (
    SELECT metadata_version AS package_metadata_version,
           lower(name) AS package_name,
           version AS package_version,
           summary AS package_summary,
           description AS package_description,
           description_content_type AS package_description_content_type,
           author AS package_author,
           author_email AS package_author_email,
           maintainer AS package_maintainer,
           maintainer_email AS package_maintainer_email,
           license AS package_license,
           keywords AS package_keywords,
           classifiers AS package_classifiers,
           platform AS package_platform,
           home_page AS package_home_page,
           download_url AS package_download_url,
           requires_python AS package_requires_python,
           requires AS package_requires,
           provides AS package_provides,
           obsoletes AS package_obsoletes,
           requires_dist AS package_requires_dist,
           provides_dist AS package_provides_dist,
           obsoletes_dist AS package_obsoletes_dist,
           requires_external AS package_requires_external,
           project_urls AS package_project_urls,
           uploaded_via AS package_uploaded_via,
           upload_time AS package_uploaded_at,
           filename AS package_filename,
           size AS package_size_bytes,
           path AS package_path,
           python_version AS package_python_version,
           packagetype AS package_package_type,
           comment_text AS package_comment_text,
           has_signature AS package_has_signature,
           md5_digest AS package_md5_digest,
           sha256_digest AS package_sha256_digest,
           blake2_256_digest AS package_blake2_256_digest,
           license_expression AS package_license_expression,
           license_files AS package_license_files
    FROM distributions
)
SELECT * FROM staged
QUALIFY row_number() OVER (
    PARTITION BY package_name, package_version
    ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
